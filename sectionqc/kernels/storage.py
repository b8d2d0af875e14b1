"""Executor-side file I/O for operations that Spark's sources and sinks don't support."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs, parquet

_MAX_NAME_LENGTH = 200

# Exceptions raised when reading a corrupt, inaccessible or deleted file.
_READ_ERRORS = (ValueError, OSError, pa.ArrowNotImplementedError)
# Maps each expected type to a regex of the stored types that can be cast to it.
_COMPATIBLE_TYPE_PATTERNS = {
    "int64": r"u?int\d+",
    "double": "float|double",
    "bool": "bool",
    "string": "string|binary",
}


def resolve_filesystem(path: str, default_system: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (not percent-encoded) to a filesystem and a path within it."""
    qualified_path = (
        re.sub(r"/+$", "", default_system) + path if path.startswith("/") else path
    )
    scheme, host, raw_path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", qualified_path
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}{quote(raw_path)}"
    )


def encode_folder_name(key: str) -> str:
    """Encode an arbitrary key as a unique folder name that is safe from path traversal."""
    name = quote(key, safe="").replace(".", "%2E") or "%"
    return (
        name
        if len(name) <= _MAX_NAME_LENGTH
        else "%" + hashlib.sha256(key.encode()).hexdigest()
    )


def write_files(
    keys: pa.Array, names: pa.Array, contents: pa.Array, root: str, default_system: str
) -> pa.Array:
    """Write each file to ``<root>/<encoded key>/<name>`` and return the output paths."""
    filesystem, root_path = resolve_filesystem(root, default_system)
    folders = [encode_folder_name(key) for key in keys.to_pylist()]
    for folder in set(folders):
        filesystem.create_dir(f"{root_path}/{folder}")
    relative_paths = [
        f"{folder}/{name}" for folder, name in zip(folders, names.to_pylist())
    ]
    for relative_path, content in zip(relative_paths, contents):
        # Write to a temp file and rename, so concurrent task attempts never leave a partial file.
        temp_path = f"{root_path}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            file.write(content.as_buffer())
        filesystem.move(temp_path, f"{root_path}/{relative_path}")
    return pa.array(
        [f"{root}/{relative_path}" for relative_path in relative_paths], pa.string()
    )


def swap_folders(
    names: pa.Array,
    staging_dir: str,
    target_dir: str,
    backup_dir: str,
    default_system: str,
) -> pa.Array:
    """Move the named folders from ``staging_dir`` to ``target_dir``.

    Existing target folders are moved to ``backup_dir`` first. A retried task skips folders that
    have already been moved.
    """
    filesystem, _ = resolve_filesystem(target_dir, default_system)
    staging_dir, target_dir, backup_dir = (
        resolve_filesystem(path, default_system)[1]
        for path in (staging_dir, target_dir, backup_dir)
    )
    filesystem.create_dir(target_dir)
    filesystem.create_dir(backup_dir)
    for name in names.to_pylist():
        staged_info, target_info = filesystem.get_file_info(
            [f"{staging_dir}/{name}", f"{target_dir}/{name}"]
        )
        if staged_info.type == fs.FileType.NotFound:
            continue
        if target_info.type != fs.FileType.NotFound:
            filesystem.move(target_info.path, f"{backup_dir}/{name}")
        filesystem.move(staged_info.path, target_info.path)
    return names


def open_file(path: str, default_system: str) -> pa.NativeFile:
    filesystem, resolved_path = resolve_filesystem(path, default_system)
    return filesystem.open_input_file(resolved_path)


def find_missing_columns(uris: pa.Array, required_columns: Sequence[str]) -> pa.Array:
    """Return the required columns missing from each Parquet file's footer schema."""
    missing = []
    for uri in uris.to_pylist():
        with open_file(unquote(uri), default_system="") as file:
            file_columns = parquet.read_schema(file).names
        missing.append([name for name in required_columns if name not in file_columns])
    return pa.array(missing, pa.list_(pa.string()))


def _require_fields(file_schema: pa.Schema, expected_schema: pa.Schema) -> None:
    for field in expected_schema:
        if file_schema.names.count(field.name) != 1:
            raise ValueError(f"it needs one column {field.name}")
        actual_type = file_schema.field(field.name).type
        if not re.fullmatch(
            _COMPATIBLE_TYPE_PATTERNS[str(field.type)], str(actual_type)
        ):
            raise ValueError(
                f"column {field.name} holds {actual_type}, not {field.type}"
            )


def inspect_files(
    paths: Sequence[str], expected_schema: pa.Schema, default_system: str
) -> Iterator[dict]:
    """Yield metadata for each existing file, including its text (CSV) or row group count (Parquet).

    Read and schema validation errors are reported in ``problem`` instead of being raised.
    """
    for path in paths:
        filesystem, resolved_path = resolve_filesystem(path, default_system)
        entry = {"file_path": path}
        try:
            info = filesystem.get_file_info(resolved_path)
            if not info.is_file:
                continue
            entry |= {"size_bytes": info.size, "modified_at": info.mtime}
            with filesystem.open_input_file(resolved_path) as file:
                if path.endswith(".csv"):
                    entry["file_text"] = file.read().decode()
                elif path.endswith(".parquet"):
                    footer = parquet.read_metadata(file)
                    _require_fields(
                        _normalise_string_types(footer.schema.to_arrow_schema()),
                        expected_schema,
                    )
                    entry["row_groups"] = footer.num_row_groups
        except _READ_ERRORS as error:
            entry["problem"] = str(error)
        yield entry


def _normalise_string_types(schema: pa.Schema) -> pa.Schema:
    """Unwrap dictionary types and map large string, string view and large binary types to string.

    These variants only reflect the in-memory representation used by the file's writer.
    """

    def normalise_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_dictionary(dtype):
            return normalise_type(dtype.value_type)
        return (
            pa.string()
            if str(dtype) in ("large_string", "string_view", "large_binary")
            else dtype
        )

    return pa.schema([field.with_type(normalise_type(field.type)) for field in schema])


def read_row_group(
    path: str, row_group: int, schema: pa.Schema, default_system: str
) -> Iterator[pa.RecordBatch]:
    """Read one row group in batches, selecting and casting columns to match ``schema``."""
    with open_file(path, default_system) as file:
        reader = parquet.ParquetFile(file, page_checksum_verification=True)
        remaining_rows = reader.metadata.row_group(row_group).num_rows
        for batch in reader.iter_batches(
            1 << 16, [row_group], schema.names, use_threads=False
        ):
            remaining_rows -= len(batch)
            yield pa.record_batch(
                [batch[field.name].cast(field.type) for field in schema], schema
            )
        if remaining_rows:
            raise ValueError("rows are missing")


def get_row_group_error(
    path: str, row_group: int, schema: pa.Schema, default_system: str
) -> str | None:
    """Return an error message if the row group cannot be read in full, otherwise None."""
    try:
        for _ in read_row_group(path, row_group, schema, default_system):
            pass
    except _READ_ERRORS as error:
        return f"row group {row_group} is damaged: {error}"
    return None
