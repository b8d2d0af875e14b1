"""The package version and the QC version label written to records this library produces."""

__version__ = "1.0.0"

QC_VERSION = f"sectionqc-{__version__}"
