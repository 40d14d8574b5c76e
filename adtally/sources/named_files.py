"""Write output files with exact names, which Spark's built-in writers do not support."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrameWriter, SparkSession

from adtally.sources.filesystem import Folder

_PARTITION_PREFIX = "file_name="


def write_named_files(
    spark: SparkSession, writer: DataFrameWriter, folder: str, in_parts: bool = False
) -> list[str]:
    """Run a text or CSV writer, writing each row to its ``file_name`` in ``folder``, and return the file names.

    Each name becomes a single file, so all its rows must be in one partition. With ``in_parts``, it becomes a folder
    with one part file per partition that contains its rows. Spark's output is renamed rather than copied, so each
    name appears only once it is complete. Existing files are never overwritten.
    """
    target = Folder(spark, folder)
    with target.temporary_subfolder("_parts") as staging_dir:
        writer.partitionBy("file_name").option("maxRecordsPerFile", 0).mode(
            "append"
        ).save(staging_dir)
        subfolder = staging_dir.rpartition("/")[2]
        partition_dirs = {
            unquote(
                partition.removeprefix(_PARTITION_PREFIX)
            ): f"{subfolder}/{partition}"
            for partition in target.names(subfolder)
            if partition.startswith(_PARTITION_PREFIX)
        }
        if conflicting_names := partition_dirs.keys() & target.names():
            raise FileExistsError(f"{folder} already holds {sorted(conflicting_names)}")
        for name, partition in partition_dirs.items():
            target.rename(
                partition if in_parts else _get_single_part_file(target, partition),
                name,
            )
    return list(partition_dirs)


def _get_single_part_file(folder: Folder, partition: str) -> str:
    (part_file,) = (
        name for name in folder.names(partition) if name.startswith("part-")
    )
    return f"{partition}/{part_file}"
