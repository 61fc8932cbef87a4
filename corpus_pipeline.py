"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables) and returns the documents it keeps; the
last returns their token pieces.  Between stages the documents are written as
Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from standcast.llm.frames import read_table
from standcast.llm.language import keep_known_languages
from standcast.llm.packing import pack_for_training
from standcast.llm.quality import keep_good_quality
from standcast.llm.simhash import keep_one_of_each
from standcast.session import materialise

STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables), f"stage-{name}")
    return docs
