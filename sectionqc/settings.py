"""Site settings for experiment paths and transcript metrics."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Site-specific configuration.

    Attributes:
        output_root: Folder that relative experiment ids are resolved against.
        qc_root: Root folder for the reported QC output and tracker paths.
        min_qv: Minimum call quality required to pass the transcript filter.
        bin_um: Edge length of a mask bin in micrometres; must match the masks in use.
        min_bin_transcripts: Minimum number of filtered transcripts for a bin to count as occupied.
    """

    output_root: str = "/lab/output"
    qc_root: str = "/lab/qc"
    min_qv: float = 20.0
    bin_um: float = 10.0
    min_bin_transcripts: int = 2

    @property
    def bin_area(self) -> float:
        """Area of one bin in square micrometres."""
        return float(self.bin_um) ** 2


DEFAULT_SETTINGS = Settings()
