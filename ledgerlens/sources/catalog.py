"""The index catalog: table statistics, discovery of visible indices and
their mappings flattened into field paths and types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.glob import star_glob_to_regex
from ledgerlens.functions.screening import check_request
from ledgerlens.sources.tables import TABLE_NAMES, read_table

# Indices whose mapping is fetched and flattened, at most.
DEFAULT_MAX_INDICES = 50


def table_stats(spark: SparkSession, root: str, names: Sequence[str] = TABLE_NAMES) -> DataFrame:
    """Rows and stored bytes of each table.  Only file metadata columns are
    read: rows are counted per data file and each file's size is counted
    once."""
    out = None
    for name in names:
        per_file = (read_table(spark, root, name)
                    .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
                    .groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s")))
        row = per_file.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("doc_count"),
                           F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("store_size_bytes"))
        row = row.select(F.lit(name).alias("table_name"), "doc_count", "store_size_bytes")
        out = row if out is None else out.unionByName(row)
    return out


def catalog_table_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return table_stats(spark, root)


# Walks a mapping tree held as JSON text.  Each node is visited in source
# order; ``ord`` records the path of positions (0 = properties, 1 = fields
# between levels), so sorting by it lists a parent before its sub-fields.
_FLATTEN_SQL = """
WITH RECURSIVE nodes(idx, path, ord, node) AS (
  SELECT m.idx, e.key, array(e.pos), e.value
  FROM {catalog} m
  LATERAL VIEW posexplode(from_json(get_json_object(m.mapping, '$.properties'),
                                    'map<string,string>')) e AS pos, key, value
  UNION ALL
  SELECT n.idx, n.path || '.' || c.key, concat(n.ord, array(c.branch, c.pos)), c.value
  FROM nodes n
  LATERAL VIEW inline(concat(
    transform(coalesce(map_entries(from_json(get_json_object(n.node, '$.properties'),
                                             'map<string,string>')), array()),
              (x, i) -> named_struct('branch', 0, 'pos', i, 'key', x.key, 'value', x.value)),
    transform(coalesce(map_entries(from_json(get_json_object(n.node, '$.fields'),
                                             'map<string,string>')), array()),
              (x, i) -> named_struct('branch', 1, 'pos', i, 'key', x.key, 'value', x.value)))) c
)
SELECT idx, path AS field, get_json_object(node, '$.type') AS type, ord FROM nodes
"""


def mapping_entries(spark: SparkSession, catalog: DataFrame, index_col: str = "index",
                    mapping_col: str = "mapping") -> DataFrame:
    """One row (idx, ord, field, type) per typed node of every mapping; ``ord``
    follows mapping order."""
    src = catalog.select(F.col(index_col).alias("idx"), F.col(mapping_col).alias("mapping"))
    return spark.sql(_FLATTEN_SQL, catalog=src).filter(F.col("type").isNotNull())


def flatten_mappings(spark: SparkSession, catalog: DataFrame, index_col: str = "index",
                     mapping_col: str = "mapping") -> DataFrame:
    """One row per index: ``fields``, the typed nodes of its mapping JSON as
    ``ARRAY<STRUCT<field, type>>`` in mapping order, a parent before its
    sub-fields.  Nodes without a type (pure objects) give no entry.  When a
    path repeats, the first type wins.  A NULL or unreadable mapping gives
    an empty list.  The tree is walked by a recursive query inside Spark;
    each index's field list is bounded by its mapping's size."""
    nodes = mapping_entries(spark, catalog, index_col, mapping_col)
    first = nodes.groupBy("idx", "field").agg(F.min_by(F.struct("ord", "type"), "ord").alias("_m"))
    per_index = first.groupBy("idx").agg(F.sort_array(F.collect_list(
        F.struct(F.col("_m.ord").alias("ord"), F.col("field"), F.col("_m.type").alias("type")))).alias("_f"))
    fields = per_index.select(F.col("idx").alias(index_col), F.transform(
        "_f", lambda x: F.struct(x["field"].alias("field"), x["type"].alias("type"))).alias("fields"))
    empty = F.array().cast("array<struct<field:string,type:string>>")
    return (catalog.select(index_col).distinct().join(fields, index_col, "left")
                   .select(index_col, F.coalesce("fields", empty).alias("fields")))


def merge_index_fields(fields: DataFrame, group_col: str, index_col: str = "index",
                       fields_col: str = "fields") -> DataFrame:
    """One field list per group of concrete indices (for example all indices
    behind a pattern): each path once, with the type of its first
    occurrence, indices taken in name order and fields in mapping order.
    Groups whose indices have no fields keep an empty list."""
    entries = fields.select(group_col, index_col, F.posexplode_outer(fields_col).alias("pos", "f"))
    firsts = (entries.filter(F.col("f").isNotNull())
                     .groupBy(group_col, F.col("f.field").alias("field"))
                     .agg(F.min(F.struct(index_col, "pos", F.col("f.type").alias("type"))).alias("_m")))
    merged = firsts.groupBy(group_col).agg(F.sort_array(F.collect_list(
        F.struct(F.col(f"_m.{index_col}").alias("i"), F.col("_m.pos").alias("p"), "field",
                 F.col("_m.type").alias("type")))).alias("_f"))
    out = merged.select(group_col, F.transform(
        "_f", lambda x: F.struct(x["field"].alias("field"), x["type"].alias("type"))).alias(fields_col))
    empty = F.array().cast("array<struct<field:string,type:string>>")
    return (fields.select(group_col).distinct().join(out, group_col, "left")
                  .select(group_col, F.coalesce(fields_col, empty).alias(fields_col)))


def parse_count(text: Column) -> Column:
    """The whole number that a count held as text is, blanks around it
    allowed; 0 for anything else."""
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0)).cast("bigint")


def discover(spark: SparkSession, catalog: DataFrame, pattern: str = "*", include_hidden: bool = False,
             allowed: Sequence[str] = (), max_indices: int = DEFAULT_MAX_INDICES) -> DataFrame:
    """Visible indices matching ``pattern`` ranked by document count (ties by
    name), capped at ``max_indices``, each with its flattened mapping.

    ``total_indices`` counts the visible (and allowlisted) indices before the
    cap and ``discovered`` those kept.  Mappings are flattened only for the
    kept indices."""
    check_request(pattern)
    rows = catalog
    parts = [p for p in pattern.split(",") if p]
    if parts != ["*"]:
        regex = r"\A(?:" + "|".join(star_glob_to_regex(p)[2:-2] for p in parts) + r")\z"
        rows = rows.filter(F.col("index").rlike(regex))
    if not include_hidden:
        rows = rows.filter(~F.col("index").startswith("."))
    if allowed:
        regex = r"\A(?:" + "|".join(star_glob_to_regex(p)[2:-2] for p in allowed) + r")\z"
        rows = rows.filter(F.col("index").rlike(regex))
    rows = rows.withColumn("doc_count", parse_count(F.col("doc_count")))
    total = rows.select(F.count(F.lit(1))).scalar()
    order = [F.col("doc_count").desc(), F.col("index").asc()]
    kept = rows.orderBy(*order).limit(max_indices)
    kept = kept.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    fields = flatten_mappings(spark, kept)
    return (kept.join(fields, "index", "left")
                .select("index", "health", "status", "doc_count", "store_size", "rank",
                        total.cast("int").alias("total_indices"),
                        F.least(total, F.lit(max_indices)).cast("int").alias("discovered"), "fields"))


def discover_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return discover(spark, read_table(spark, root, "index_catalog"))


PATTERNS = ("transactions-*", "audit-*", "logs-*", "apm-*", "customers-*", "alerts-*")


def merge_pattern_fields(spark: SparkSession, catalog: DataFrame, patterns: Sequence[str] = PATTERNS) -> DataFrame:
    """Each field path once per index pattern, over all indices that match it.

    The first index by name gives the type.  ``conflict`` tells that the
    pattern's mappings disagree about it."""
    matching = F.array_compact(F.array(*[F.when(F.col("idx").rlike(star_glob_to_regex(p)), F.lit(p)) for p in patterns]))
    entries = mapping_entries(spark, catalog).withColumn("pattern", F.explode(matching))
    return (entries.groupBy("pattern", "field")
                   .agg(F.min(F.struct("idx", "ord", "type")).alias("first"), F.count_distinct("idx").alias("indices"),
                        (F.min("type") != F.max("type")).alias("conflict"))
                   .select("pattern", "field", "first.type", F.col("first.idx").alias("first_index"), "indices", "conflict"))


def merge_pattern_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return merge_pattern_fields(spark, read_table(spark, root, "index_catalog"))
