"""Tiling that splits the pairwise comparisons of any size of group into bounded tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replicate_to_tiles(
    members: DataFrame, block: Column, num_partners: Column
) -> DataFrame:
    """Replicate each member to one ``tile`` per partner block in ``range(num_partners)``.

    A tile is an unordered pair of blocks. After grouping by group and ``tile``, each pair is
    compared exactly once: within the block if ``diagonal`` is true, otherwise across both blocks.
    """
    replicated = members.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile = F.struct(
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    is_diagonal = F.col("block") == F.col("partner")
    return replicated.withColumns({"tile": tile, "diagonal": is_diagonal}).drop(
        "partner"
    )
