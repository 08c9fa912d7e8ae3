"""Names that exact matching with the catalogue overlooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import as_column


def loose_form(name: str | Column) -> Column:
    """Letters, combining marks and decimal digits of a name, without a remark in brackets at its end.

    White space after the remark is ignored. The remark starts at the last
    opening bracket: ``dune (novel) `` and ``dune`` have the same loose form.
    """
    whole = F.regexp_replace(as_column(name), r"(?U)\([^(]*\)\s*\z", "")
    return F.regexp_replace(whole, r"[^\p{L}\p{M}\p{Nd}]", "")


def near_title_matches(streams: DataFrame, books: DataFrame, movies: DataFrame) -> DataFrame:
    """Session titles and book names that equal no catalogue title but share the loose form of one.

    One row per source, name and title, with the number of rows that hold the
    name. Rows are counted per name first, so that a hot title meets the
    catalogue once. Names without a letter or digit match nothing.
    """
    titles = movies.where("title IS NOT NULL").select("title").distinct()
    named = [
        df.select(F.lit(source).alias("source"), F.col(column).alias("name"))
        for source, df, column in (("streams", streams, "movie_title"), ("books", books, "name"))
    ]
    counted = reduce(DataFrame.unionByName, named).where("name IS NOT NULL").groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    missed = counted.join(titles, counted["name"] == titles["title"], "left_anti")
    forms = titles.select("title", loose_form("title").alias("form"))
    return missed.withColumn("form", loose_form("name")).where("form <> ''").join(forms, "form").select(
        "source", "name", "title", "rows"
    )
