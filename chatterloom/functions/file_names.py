"""What a file's name says about its content, as in 'drops/17/video_master_dataset.csv'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes that follow the platform in a file name.
_FILE_SUFFIXES = ("_master_dataset", "_dataset", "_cleaned")


def parse_file_tags(path: Column) -> dict[str, Column]:
    """Extract the `platform` and the `stage` ('raw' or 'clean') from a file name."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"(?<=.)\.[^.]*\z", "")
    return {
        "platform": F.lower(F.get(F.split(stem, "|".join(_FILE_SUFFIXES)), 0)),
        "stage": F.when(F.lower(stem).contains("clean"), "clean").otherwise("raw"),
    }
