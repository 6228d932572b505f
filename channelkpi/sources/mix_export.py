"""Load another team's wide-format text export of category shares into a typed, long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelkpi.functions.columns import quoted
from channelkpi.functions.text import decimal_number, strip
from channelkpi.operators.ranking import first_per_group
from channelkpi.sources.categories import Categories
from channelkpi.sources.inputs import Inputs
from channelkpi.sources.schemas import MIX_METRIC_COLUMNS
from channelkpi.sources.store import publish_table


def read_mix_export(inputs: Inputs) -> DataFrame:
    """Read the export, which has one string column per category alias."""
    category_ddl = ", ".join(
        f"{quoted(alias)} string" for alias in inputs.categories.aliases
    )
    schema = f"line_no bigint, dealer_code string, country string, {category_ddl}"
    return inputs.read("mix_exports", schema)


def _extract_last_value(column_name: str, key: str) -> Column:
    """Extract the value of the last ``, key=value`` pair, up to the next ``, `` delimiter."""
    return strip(
        F.regexp_extract(column_name, rf"(?sU)\A.*, \s*{key}\s*=(.*?)(?:, |\z)", 1)
    )


def parse_mix_export(export_df: DataFrame, categories: Categories) -> DataFrame:
    """Parse cells like ``{dealer_mix_pct=7.61, gap_pct=0.16}`` into a row per dealer and category.

    Only the last line for each dealer is used. Malformed pairs and unknown keys are ignored, and
    missing or non-numeric values become null.
    """
    latest_df = first_per_group(
        export_df.filter("dealer_code != ''"), ["dealer_code"], ["-line_no"]
    )
    cells = F.expr(f"array({', '.join(map(quoted, categories.aliases))})")
    cell_body = F.rtrim(F.ltrim(strip("cell"), F.lit("{")), F.lit("}"))
    return (
        latest_df.select(
            "dealer_code", "country", F.posexplode(cells).alias("place", "cell")
        )
        .withColumn("pieces", F.concat(F.lit(", "), cell_body))
        .withColumns(
            {key: _extract_last_value("pieces", key) for key in MIX_METRIC_COLUMNS}
        )
        .select(
            "dealer_code",
            "country",
            F.get(categories.label_array, "place").alias("aftersales_category"),
            F.get(categories.alias_array, "place").alias("category_alias"),
            *[decimal_number(key).alias(key) for key in MIX_METRIC_COLUMNS],
        )
    )


def mix_export_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the category-mix export into the ``exported_mix`` table."""
    inputs = Inputs(spark, input_dir)
    mix_df = parse_mix_export(read_mix_export(inputs), inputs.categories)
    return publish_table(mix_df, output_dir, "exported_mix")
