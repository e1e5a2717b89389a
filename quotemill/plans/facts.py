"""Fact-table and processed-zone checks, repairs and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.measures import clean_symbol, is_number, is_unclean_symbol
from quotemill.functions.timestamps import to_wall_time
from quotemill.operators import topk
from quotemill.schemas import FACT_COLUMNS, FACT_DEFINITION, MEASURES
from quotemill.session import read_table, use_utc
from quotemill.sinks.facts import to_fact_rows


def _facts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "market_facts")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "staged_quotes")


# -- verification ------------------------------------------------------------

def latest_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` fact rows loaded last, with a fixed tie-break."""
    return topk.latest_loaded(_facts(spark, root), n)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the processed zone."""
    return topk.preview(_staged(spark, root).select(*FACT_COLUMNS), n)


# -- gate ----------------------------------------------------------------------

def gate_report(staged: DataFrame) -> DataFrame:
    """For each measure: rows, rows holding a real value (not NULL, not NaN),
    and whether the column passes (no rows, or at least one real value).
    An absent measure column fails."""
    present_cols = set(staged.columns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        if m in present_cols:
            aggs.append(F.count_if(is_number(m)).alias(m))
    one = staged.agg(*aggs)
    parts = []
    for m in MEASURES:
        present = F.col(m) if m in present_cols else F.lit(0).cast("bigint")
        passed = ((F.col("rows") == 0) | (present > 0)) if m in present_cols else F.lit(False)
        parts.append(F.struct(
            F.lit(m).alias("column_name"),
            F.col("rows").alias("rows"),
            present.alias("present"),
            passed.alias("passed"),
        ))
    return one.select(F.explode(F.array(*parts)).alias("g")).select("g.*")


def all_null_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate report over the processed zone."""
    return gate_report(_staged(spark, root))


# -- stacking and conversion ---------------------------------------------------

def stack_by_name(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Both inputs in one bag, matched by column name, times aligned to UTC wall time."""
    aligned = with_wall_times(staged)
    return facts.withColumn("origin", F.lit("market_facts")).unionByName(
        aligned.withColumn("origin", F.lit("staged_quotes")), allowMissingColumns=True
    )


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    return stack_by_name(_facts(spark, root), _staged(spark, root)).select(*FACT_COLUMNS, "origin")


# -- repair and audit ----------------------------------------------------------

QUOTE_KEY = ["coin_id", "coin_symbol", "price_usd", "market_cap_usd", "volume_24h_usd", "source_timestamp"]


def collapse_reloads(facts: DataFrame) -> DataFrame:
    """Rows equal but for load_date become one, with the first load and a copy count."""
    return facts.groupBy(*QUOTE_KEY).agg(
        F.min("load_date").alias("first_load"), F.count(F.lit(1)).alias("copies")
    )


def fact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return collapse_reloads(_facts(spark, root))


def load_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load run: rows, assets, source-time range, NULL source times and exact duplicates."""
    f = _facts(spark, root)
    distinct_rows = f.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return distinct_rows.groupBy("load_date").agg(
        F.sum("c").alias("rows"),
        F.count_distinct(F.when(F.col("coin_id") != "", F.col("coin_id"))).alias("assets"),
        F.min("source_timestamp").alias("first_source"),
        F.max("source_timestamp").alias("last_source"),
        F.sum(F.when(F.col("source_timestamp").isNull(), F.col("c")).otherwise(0)).alias("null_source"),
        (F.sum("c") - F.count(F.lit(1))).alias("duplicate_rows"),
    )


def symbol_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Asset ids seen with several symbols, and symbols shared by several ids
    (symbols compared trimmed and lower-cased)."""
    f = _facts(spark, root).where((F.col("coin_id") != "") & F.col("coin_symbol").isNotNull())
    pairs = f.select("coin_id", clean_symbol("coin_symbol").alias("symbol")).where(
        F.col("symbol") != ""
    ).distinct()
    by_id = pairs.groupBy("coin_id").agg(F.sort_array(F.collect_set("symbol")).alias("others"))
    by_sym = pairs.groupBy("symbol").agg(F.sort_array(F.collect_set("coin_id")).alias("others"))
    return by_id.where(F.size("others") >= 2).select(
        F.lit("id_many_symbols").alias("kind"), F.col("coin_id").alias("value"), "others"
    ).unionByName(
        by_sym.where(F.size("others") >= 2).select(
            F.lit("symbol_many_ids").alias("kind"), F.col("symbol").alias("value"), "others"
        )
    )


def measure_flags() -> F.Column:
    """Problems of one processed row, in a fixed order."""
    p, c, v = F.col("price_usd"), F.col("market_cap_usd"), F.col("volume_24h_usd")
    checks = [
        ("price_null", p.isNull()),
        ("price_nan", F.isnan(p)),
        ("price_nonpositive", is_number(p) & (p <= 0)),
        ("cap_null", c.isNull()),
        ("cap_nan", F.isnan(c)),
        ("cap_zero", c == 0),
        ("cap_negative", is_number(c) & (c < 0)),
        ("volume_null", v.isNull()),
        ("volume_nan", F.isnan(v)),
        ("volume_negative", is_number(v) & (v < 0)),
        ("symbol_null", F.col("coin_symbol").isNull()),
        ("symbol_unclean", is_unclean_symbol("coin_symbol")),
        ("id_empty", F.col("coin_id") == ""),
        ("ts_null", F.col("source_timestamp").isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def invalid_measures(spark: SparkSession, root: str) -> DataFrame:
    """Processed rows that cannot be trusted, with the list of problems."""
    s = _staged(spark, root).select(*FACT_COLUMNS).withColumn("flags", measure_flags())
    return s.where(F.size("flags") > 0)


# -- schema conformance --------------------------------------------------------

def _compatible(found: str | None, expected: str) -> bool:
    if found is None:
        return False
    if found == expected:
        return True
    if expected.startswith("varchar(") and found == "string":
        return True
    return expected == "timestamp_ntz" and found == "timestamp"


def conformance(df: DataFrame, table_name: str) -> DataFrame:
    """Compare ``df`` with the fact table's definition, one row per column.

    Types come from the schema; the only data pass is one aggregate that
    counts text values longer than their declared bound.
    """
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.lit(1).alias("_one")]
    for name, expected in FACT_DEFINITION:
        if expected.startswith("varchar(") and name in found:
            n = int(expected[len("varchar("):-1])
            aggs.append(F.count_if(F.length(F.col(name).cast("string")) > n).alias(f"_long_{name}"))
    counts = df.agg(*aggs[1:]) if len(aggs) > 1 else df.sparkSession.range(1).select(*aggs)
    rows = []
    for name, expected in FACT_DEFINITION:
        f_type = found.get(name)
        long_col = F.col(f"_long_{name}") if expected.startswith("varchar(") and name in found else F.lit(0).cast("bigint")
        rows.append(F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(f_type).cast("string").alias("found_type"),
            F.lit(expected).alias("expected_type"),
            F.lit(_compatible(f_type, expected)).alias("compatible"),
            long_col.cast("bigint").alias("too_long"),
        ))
    defined = {n for n, _ in FACT_DEFINITION}
    for name, f_type in found.items():
        if name not in defined:
            rows.append(F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(f_type).alias("found_type"),
                F.lit(None).cast("string").alias("expected_type"),
                F.lit(False).alias("compatible"),
                F.lit(0).cast("bigint").alias("too_long"),
            ))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def schema_conformance(spark: SparkSession, root: str) -> DataFrame:
    return conformance(_staged(spark, root), "staged_quotes").unionByName(
        conformance(_facts(spark, root), "market_facts")
    )


# -- diff and merge ------------------------------------------------------------

MATCH_KEY = ["coin_id", "source_timestamp"]


def _one_triple(df: DataFrame, prefix: str) -> DataFrame:
    triples = df.where(F.col("source_timestamp").isNotNull()).select(*MATCH_KEY, *MEASURES).distinct()
    return triples.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        *[F.any_value(m).alias(f"{prefix}_{m}") for m in MEASURES],
    ).where(F.col(f"{prefix}_n") == 1)


def diff_staged(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Keys present on both sides with exactly one measure triple each and
    different values; ``changed`` names the measures that differ."""
    f = _one_triple(facts, "f")
    s = _one_triple(with_wall_times(staged), "s")
    j = f.join(s, MATCH_KEY)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"f_{m}").eqNullSafe(F.col(f"s_{m}")), F.lit(m)) for m in MEASURES]),
        lambda x: x.isNotNull(),
    )
    out = j.select(
        *MATCH_KEY,
        F.col("f_price_usd").alias("fact_price"),
        F.col("f_market_cap_usd").alias("fact_cap"),
        F.col("f_volume_24h_usd").alias("fact_volume"),
        F.col("s_price_usd").alias("staged_price"),
        F.col("s_market_cap_usd").alias("staged_cap"),
        F.col("s_volume_24h_usd").alias("staged_volume"),
        changed.alias("changed"),
    )
    return out.where(F.size("changed") > 0)


def with_wall_times(staged: DataFrame) -> DataFrame:
    """Processed-zone rows with times as UTC wall time; values unchanged."""
    return staged.withColumns(
        {c: to_wall_time(F.col(c)) for c in ("source_timestamp", "load_date") if c in staged.columns}
    )


def staged_fact_diff(spark: SparkSession, root: str) -> DataFrame:
    return diff_staged(_facts(spark, root), _staged(spark, root))


def merge_staged(facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Upsert by (coin_id, source_timestamp): fact rows whose key matches a
    staged row are replaced by all staged rows of that key; unmatched fact
    rows stay; staged rows with a NULL source time are always added."""
    s = to_fact_rows(staged)
    keys = s.where(F.col("source_timestamp").isNotNull()).select(*MATCH_KEY).distinct()
    facts, timeless = facts.select(*FACT_COLUMNS), F.col("source_timestamp").isNull()
    kept = facts.where(~timeless).join(keys, MATCH_KEY, "left_anti")
    return kept.unionByName(facts.where(timeless)).unionByName(s)

