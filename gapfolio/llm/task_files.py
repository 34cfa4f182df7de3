"""Direct file I/O from tasks, on any file system that both Spark and pyarrow can access.

Each task attempt writes to unique file names. Successful attempts list their files in a manifest,
which Spark commits like any table, and readers rely only on that manifest. Executor loss or speculative
execution can therefore leave orphaned files, but never missing or duplicate records.
"""

import os
import string
import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapfolio.errors import InputError
from gapfolio.sources.files import COMMIT_OPTIONS, is_write_complete
from gapfolio.sources.storage import exists, qualified_uri

MANIFEST_FILENAME = "manifest.parquet"
MAX_MODEL_BYTES = 256 << 20


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the output folder's qualified URI, raising if a completed or interrupted job already wrote to it."""
    if has_manifest(spark, path):
        raise InputError(f"{path} already holds an output; choose another folder.")
    return qualified_uri(spark, path)


def create_file(
    folder_uri: str, stem: str, extension: str
) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file under ``folder_uri``, and return its name and output stream."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(folder_uri)
    file_system.create_dir(path)
    filename = f"{stem}-{uuid.uuid4().hex}.{extension}"
    return filename, file_system.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=1 << 20
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for range reads. Unlike Spark, pyarrow requires non-ASCII URI characters to be percent-encoded."""
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        quote(uri, safe=string.punctuation)
    )
    return file_system.open_input_file(path)


def commit_manifest(manifest_df: DataFrame, path: str) -> DataFrame:
    """Run the file-writing tasks, commit their output rows as the folder's manifest, and return the manifest."""
    manifest_df.write.options(**COMMIT_OPTIONS).parquet(f"{path}/{MANIFEST_FILENAME}")
    return read_manifest(manifest_df.sparkSession, path)


def has_manifest(spark: SparkSession, path: str) -> bool:
    """Return whether a write to this folder was ever started, even if it did not complete."""
    return exists(spark, f"{path}/{MANIFEST_FILENAME}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a completed write, adding the ``uri`` of each ``file``."""
    if not is_write_complete(spark, f"{path}/{MANIFEST_FILENAME}"):
        raise InputError(f"{path} holds no finished output.")
    uri = F.concat(F.lit(f"{qualified_uri(spark, path)}/"), "file")
    return spark.read.parquet(f"{path}/{MANIFEST_FILENAME}").withColumn("uri", uri)


def read_model_file(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file as bytes, defaulting to ``default_name`` in the local folder ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {default_name}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    with (
        pa.OSFile(path)
        if os.path.isfile(path)
        else open_file(qualified_uri(spark, path))
    ) as source:
        if source.size() > MAX_MODEL_BYTES:
            raise InputError(
                f"{path} is too large for a tokenizer that goes to every executor."
            )
        return source.read()
