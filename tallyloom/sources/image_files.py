"""Decode images with Spark's image data source, which supports PNG, JPEG, BMP, GIF and TIFF.

The data source only reads from files, and skips hidden and empty ones. Images that cannot be read in
place are first staged in scratch storage under a safe name, so every input produces a row. The staged
name encodes the original path, and pixel data is never shuffled.
"""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.pixels import SIGNATURES, image_format, is_cut_off
from tallyloom.plans.large_rows import map_large_rows
from tallyloom.plans.scratch import scratch_path
from tallyloom.sources import storage
from tallyloom.sources.file_tree import open_filesystem, read_files, task_count
from tallyloom.sources.tables import UNLIMITED_FILE_AGE

_DECODED_SCHEMA = pa.schema(
    {
        "image_format": pa.string(),
        "height": pa.int32(),
        "width": pa.int32(),
        "pixels": pa.binary(),
    }
)

# Paths that Spark's file sources ignore.
_IGNORED_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|\z)"

# Decoding is far more expensive than reading, so use smaller tasks to avoid stragglers.
_IMAGES_PER_TASK = 2_500

_CODEGEN_MODE_SETTING = "spark.sql.codegen.factoryMode"


@contextmanager
def decoding_many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable the session's codegen for actions that decode images. Results are unaffected.

    The image data source regenerates code for every file, which takes longer than decoding a small image.
    """
    previous_mode = spark.conf.get(_CODEGEN_MODE_SETTING)
    if previous_mode == "NO_CODEGEN":
        yield
        return
    spark.conf.set(_CODEGEN_MODE_SETTING, "NO_CODEGEN")
    try:
        yield
    finally:
        spark.conf.set(_CODEGEN_MODE_SETTING, previous_mode)


def scan_images(listing_df: DataFrame, root: str) -> DataFrame:
    """Decode the listed files into one row per file, with ``is_valid`` and ``pixels`` as RGB bytes.

    The listing must include every file in the folders it covers. Images are detected by content;
    ``image_format``, ``height`` and ``width`` are null for all other files.
    """
    folder = F.regexp_extract("file_path", "(?s)^(.*)/", 1)
    is_visible = ~F.col("file_path").rlike(_IGNORED_PATH_PATTERN)
    non_empty_df = listing_df.where("size_bytes > 0")
    has_colon = F.bool_or(F.contains("file_path", F.lit(":"))).alias("has_colon")
    agg_exprs = (
        F.count("*").alias("files"),
        F.count_if(is_visible).alias("visible"),
        F.sum("size_bytes").alias("size"),
    )
    folder_stats = (
        non_empty_df.groupBy(folder.alias("name")).agg(has_colon, *agg_exprs).collect()
    )
    # Hadoop cannot open a name containing a colon, so no ancestor folder of such a file is read in place.
    excluded = {
        parent
        for row in folder_stats
        if row.has_colon
        for parent in PurePosixPath(row.name, "file").parents
    }
    in_place_counts = {
        row.name: row.visible
        for row in folder_stats
        if row.visible and PurePosixPath(row.name) not in excluded
    }
    is_in_place = is_visible & folder.isin(list(in_place_counts))

    dfs = [_with_null_image_columns(listing_df.where("size_bytes = 0"))]
    if in_place_counts:
        # Spark assumes a 4 MB open cost per file, which would leave only a few dozen small images per task.
        spark = listing_df.sparkSession
        num_files = sum(row.files for row in folder_stats)
        num_tasks = max(
            task_count(spark, num_files, sum(row.size for row in folder_stats)),
            math.ceil(num_files / _IMAGES_PER_TASK),
        )
        dfs.append(
            _convert_to_rgb(
                _read_files(spark, root, list(in_place_counts))
                .where(is_in_place)
                .coalesce(num_tasks),
                root,
            )
        )
    if sum(in_place_counts.values()) < sum(row.files for row in folder_stats):
        dfs += _stage_and_decode(read_files(non_empty_df.where(~is_in_place), root))
    return reduce(DataFrame.unionByName, dfs).withColumn(
        "is_valid", F.isnotnull("pixels")
    )


def decode_other_formats(files_df: DataFrame) -> DataFrame:
    """Decode non-PNG images in ``file_path, file_bytes`` rows, since the image operators only decode PNG.

    Non-PNG images get ``height``, ``width`` and ``pixels`` instead of ``file_bytes``.
    """
    files_df = files_df.select("file_path", "file_bytes")
    non_png_signatures = [
        sig for sig, format_name in SIGNATURES.items() if format_name != "png"
    ]
    needs_decoding = F.greatest(
        *(
            F.substring("file_bytes", 1, len(sig)).eqNullSafe(F.lit(sig))
            for sig in non_png_signatures
        )
    )
    for decoded_df in _stage_and_decode(files_df.where(needs_decoding)):
        files_df = files_df.where(~needs_decoding).unionByName(
            decoded_df.drop("image_format"), allowMissingColumns=True
        )
    return files_df


def read_file_stream(
    spark: SparkSession, image_root: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream ``file_path`` and ``file_bytes`` for files arriving under ``image_root``, regardless of file age."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        .load(image_root)
    )
    parent = storage.qualify_path(spark, image_root).rpartition("/")[0] + "/"
    path = storage.relative_path(spark, F.col("path"), parent)
    return files_df.select(
        path.alias("file_path"), F.col("content").alias("file_bytes")
    )


def _read_files(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Recursively read each non-hidden file once, even if the folders overlap."""
    folder_paths = set(map(PurePosixPath, folders))
    top_level_folders = [
        folder
        for folder in folders
        if folder_paths.isdisjoint(PurePosixPath(folder).parents)
    ]
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", storage.join(root, folder))
        for folder in top_level_folders
    ]
    images_df = (
        spark.read.format("image")
        .option("recursiveFileLookup", True)
        .load(escaped_paths)
    )
    path = storage.relative_path(spark, storage.decode_uri(F.col("image.origin")), root)
    return images_df.select(
        path.alias("file_path"), "image.height", "image.width", "image.data"
    )


def _convert_to_rgb(images_df: DataFrame, root: str) -> DataFrame:
    """Convert decoded images to RGB and check for truncated files, which Spark sometimes accepts."""
    filesystem, base_path = open_filesystem(images_df.sparkSession, root)

    def to_rgb(file_path: str, height: int, width: int, data: bytes) -> tuple | None:
        if width < 0:
            return None
        with filesystem.open_input_file(storage.join(base_path, file_path)) as file:
            if is_cut_off(file):
                return None
            format_name = image_format(file.read_at(8, 0))
        # Spark stores pixels as single-channel greyscale, BGR or BGRA.
        pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)
        return format_name and (
            format_name,
            height,
            width,
            pixels[..., [0, 0, 0] if pixels.shape[2] == 1 else [2, 1, 0]].tobytes(),
        )

    return map_large_rows(
        images_df,
        to_rgb,
        ["file_path", "height", "width", "data"],
        _DECODED_SCHEMA,
        drop=["data"],
    )


def _stage_and_decode(files_df: DataFrame) -> list[DataFrame]:
    """Stage the files in scratch storage and decode them. Return a one-element list, or [] for empty input."""
    spark = files_df.sparkSession
    root = scratch_path(spark, "pictures")
    filesystem, base_path = open_filesystem(spark, root)

    def stage_file(file_path: str, content: bytes) -> tuple[bool]:
        # Idempotent: a retried task writes the same bytes to the same path.
        target = (
            storage.join(base_path, *re.findall(".{1,200}", file_path.encode().hex()))
            + ".image"
        )
        filesystem.create_dir(target.rpartition("/")[0])
        with filesystem.open_output_stream(target, compression=None) as stream:
            stream.write(content)
        return (True,)

    columns = ["file_path", "file_bytes"]
    if not map_large_rows(
        files_df.select(columns),
        stage_file,
        columns,
        pa.schema({"done": pa.bool_()}),
        columns,
    ).count():
        return []
    return [
        _convert_to_rgb(_read_files(spark, root, [""]), root).withColumn(
            "file_path", _original_path(F.col("file_path"))
        )
    ]


def _original_path(staged_path: Column) -> Column:
    return F.unhex(F.regexp_replace(staged_path, r"/|\.image", "")).cast("string")


def _with_null_image_columns(listing_df: DataFrame) -> DataFrame:
    null_exprs = (
        "string(NULL) image_format",
        "int(NULL) height",
        "int(NULL) width",
        "binary(NULL) pixels",
    )
    return listing_df.selectExpr("file_path", *null_exprs)
