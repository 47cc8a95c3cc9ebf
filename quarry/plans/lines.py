"""Jobs over the order tables (line items, orders, customers): feature
transforms, chi-square tests and regressions of line price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml import regress
from quarry.operators import features as fx
from quarry.operators.stats import chi_square_tests
from quarry.reporting import report
from quarry.sources.tables import read_table

KEYS = ("l_orderkey", "l_linenumber")


def _lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem")


def _complete(df: DataFrame, cols) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- features

ASSEMBLY_INPUTS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def line_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four columns assembled into a vector; slot 1 and the slot named l_tax sliced out."""
    li = _complete(_lineitem(spark, data_dir), ASSEMBLY_INPUTS)
    feats = fx.assemble(ASSEMBLY_INPUTS)
    return li.select(*KEYS, feats.alias("features"),
                     fx.slice_slots(feats, ASSEMBLY_INPUTS, [1], ["l_tax"]).alias("sliced"))


LINE_FEATURE_ASSEMBLY_SQL = """
SELECT l_orderkey, l_linenumber,
       [l_quantity, l_extendedprice, l_discount, l_tax]::DOUBLE[] AS features,
       [l_extendedprice, l_tax]::DOUBLE[] AS sliced
FROM lineitem
WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
"""


def line_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine products of quantity, one of (discount, tax, price) and one of (line, 1, quantity)."""
    li = _complete(_lineitem(spark, data_dir), ["l_quantity", "l_discount", "l_tax", "l_extendedprice", "l_linenumber"])
    q = F.col("l_quantity")
    a = [q]
    b = [F.col("l_discount"), F.col("l_tax"), F.col("l_extendedprice")]
    c = [F.col("l_linenumber").cast("double"), F.lit(1.0), q]
    return li.select(*KEYS, fx.interaction(a, b, c).alias("products"))


LINE_INTERACTION_SQL = """
SELECT l_orderkey, l_linenumber,
  [l_quantity*l_discount*l_linenumber, l_quantity*l_discount*1.0, l_quantity*l_discount*l_quantity,
   l_quantity*l_tax*l_linenumber, l_quantity*l_tax*1.0, l_quantity*l_tax*l_quantity,
   l_quantity*l_extendedprice*l_linenumber, l_quantity*l_extendedprice*1.0, l_quantity*l_extendedprice*l_quantity
  ]::DOUBLE[] AS products
FROM lineitem
WHERE l_quantity IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL
  AND l_extendedprice IS NOT NULL AND l_linenumber IS NOT NULL
"""

CATEGORY_INPUTS = ["l_quantity", "l_discount", "l_tax", "l_linenumber"]


def line_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots with at most ten distinct values recoded to category indexes."""
    li = _complete(_lineitem(spark, data_dir), CATEGORY_INPUTS)
    li = li.withColumn("_a", fx.assemble(CATEGORY_INPUTS))
    out, maps = fx.vector_index(li, "_a", "indexed", 10)
    report("line_category_index", category_maps={CATEGORY_INPUTS[k]: v for k, v in maps.items()})
    return out.select(*KEYS, "indexed")


def _category_sql() -> str:
    slots = []
    for c in CATEGORY_INPUTS:
        slots.append(f"""CASE WHEN (SELECT count(DISTINCT {c}) FROM base) <= 10
          THEN (SELECT idx FROM (SELECT v, row_number() OVER (ORDER BY v <> 0, v) - 1 AS idx
                FROM (SELECT DISTINCT {c}::DOUBLE AS v FROM base)) m WHERE m.v = base.{c}::DOUBLE)::DOUBLE
          ELSE {c}::DOUBLE END""")
    return ("WITH base AS (SELECT * FROM lineitem WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in CATEGORY_INPUTS)
            + ")\nSELECT l_orderkey, l_linenumber, [" + ",\n ".join(slots) + "] AS indexed FROM base")


LINE_CATEGORY_INDEX_SQL = _category_sql()

SQL_TRANSFORM_STATEMENT = "SELECT *, (l_quantity + l_tax) AS v3, (l_quantity * l_tax) AS v4 FROM __THIS__"


def line_sql_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived columns added by a SQL statement used as a pipeline stage."""
    out = fx.sql_transform(_lineitem(spark, data_dir), SQL_TRANSFORM_STATEMENT)
    return out.select(*KEYS, "v3", "v4")


LINE_SQL_TRANSFORM_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity + l_tax AS v3, l_quantity * l_tax AS v4 FROM lineitem
"""

CHI_FEATURES = ["l_linenumber", "l_discount", "l_tax"]


def line_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each discrete feature against the return flag."""
    return chi_square_tests(_lineitem(spark, data_dir), "l_returnflag", CHI_FEATURES)


LINE_CHI_STAT_SQL = """
WITH f AS (
  SELECT 'l_linenumber' AS feature, l_linenumber::DOUBLE AS v, l_returnflag AS y FROM lineitem
  UNION ALL SELECT 'l_discount', l_discount, l_returnflag FROM lineitem
  UNION ALL SELECT 'l_tax', l_tax, l_returnflag FROM lineitem),
g AS (SELECT * FROM f WHERE v IS NOT NULL AND y IS NOT NULL),
o AS (SELECT feature, v, y, count(*) AS n FROM g GROUP BY ALL),
r AS (SELECT feature, v, sum(n) AS rn FROM o GROUP BY ALL),
c AS (SELECT feature, y, sum(n) AS cn FROM o GROUP BY ALL),
t AS (SELECT feature, sum(n) AS tn, count(DISTINCT v) AS nv, count(DISTINCT y) AS ny FROM o GROUP BY ALL)
SELECT o.feature, sum(o.n * o.n / (r.rn * c.cn / t.tn)) - max(t.tn) AS statistic,
       ((max(t.nv) - 1) * (max(t.ny) - 1))::INT AS dof
FROM o JOIN r USING (feature, v) JOIN c USING (feature, y) JOIN t USING (feature)
GROUP BY o.feature
"""


def line_chi_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two features most dependent on the return flag, in list order."""
    li = _lineitem(spark, data_dir)
    tests = chi_square_tests(li, "l_returnflag", CHI_FEATURES).collect()  # one row per feature
    ranked = sorted(tests, key=lambda r: (r["p_value"], -r["statistic"], CHI_FEATURES.index(r["feature"])))
    chosen = sorted((r["feature"] for r in ranked[:2]), key=CHI_FEATURES.index)
    report("line_chi_select", selected=chosen)
    li = _complete(li, CHI_FEATURES)
    return li.select(*KEYS, F.array(*[F.col(c).cast("double") for c in chosen]).alias("selected"))


# ---------------------------------------------------------------- regression

REG_FEATURES = ["l_quantity", "l_discount", "l_tax"]
REG_LABEL = "l_extendedprice"


def _reg_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(_lineitem(spark, data_dir), [REG_LABEL, *REG_FEATURES])


def reg_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net linear model of line price; prediction and residual per row."""
    return regress.linear(_reg_rows(spark, data_dir), KEYS, REG_LABEL, REG_FEATURES, 10, 0.3, 0.8, job="reg_linear")


def reg_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised Gaussian GLM; estimate, standard error, t and p per coefficient."""
    return regress.glm(_reg_rows(spark, data_dir), REG_LABEL, REG_FEATURES, "gaussian", "identity", 10, 0.3,
                       job="reg_glm")


def reg_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree on 70 % of rows; predictions for the rest."""
    return regress.tree_flow(_reg_rows(spark, data_dir), KEYS, REG_LABEL, REG_FEATURES, "tree", 0.7, 42,
                             job="reg_decision_tree")


def reg_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 20 trees on 70 % of rows."""
    return regress.tree_flow(_reg_rows(spark, data_dir), KEYS, REG_LABEL, REG_FEATURES, "forest", 0.7, 42,
                             job="reg_random_forest")


def reg_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten boosting rounds on 70 % of rows."""
    return regress.tree_flow(_reg_rows(spark, data_dir), KEYS, REG_LABEL, REG_FEATURES, "boosted", 0.7, 42,
                             job="reg_boosted_trees")


def reg_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best non-decreasing step function of price against quantity."""
    li = _complete(_lineitem(spark, data_dir), ["l_quantity", REG_LABEL])
    return regress.isotonic(li, "l_quantity", REG_LABEL, job="reg_isotonic")


def reg_tuned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model chosen among 12 settings by validation RMSE; held-out predictions."""
    return regress.tuned_linear(_reg_rows(spark, data_dir), KEYS, REG_LABEL, REG_FEATURES, 0.1, 0.8, 42,
                                job="reg_tuned_split")


# ---------------------------------------------------------------- categories

def segment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market segments indexed by frequency and decoded back to labels."""
    cust = read_table(spark, data_dir, "customer").select("c_custkey", "c_mktsegment")
    indexed, labels = fx.string_index(cust, "c_mktsegment", "_idx")
    out = fx.index_to_string(indexed, "_idx", "restored", labels)
    return out.select("c_custkey", F.col("_idx").cast("int").alias("segment_index"), "restored")


SEGMENT_INDEX_SQL = """
WITH l AS (SELECT c_mktsegment AS v, row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) - 1 AS idx
           FROM customer WHERE c_mktsegment IS NOT NULL GROUP BY c_mktsegment)
SELECT c_custkey, coalesce(l.idx, (SELECT count(*) FROM l))::INT AS segment_index, l.v AS restored
FROM customer LEFT JOIN l ON customer.c_mktsegment = l.v
"""


def priority_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order priority as a one-hot vector without the last category."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderpriority") \
        .where(F.col("o_orderpriority").isNotNull())
    indexed, labels = fx.string_index(orders, "o_orderpriority", "_idx", handle_invalid="error")
    return fx.one_hot(indexed, "_idx", "one_hot", len(labels)).select("o_orderkey", "one_hot")


PRIORITY_ONE_HOT_SQL = """
WITH l AS (SELECT o_orderpriority AS v, row_number() OVER (ORDER BY count(*) DESC, o_orderpriority) - 1 AS idx
           FROM orders WHERE o_orderpriority IS NOT NULL GROUP BY o_orderpriority),
k AS (SELECT count(*) AS k FROM l)
SELECT o_orderkey, list_transform(range(0, (SELECT k FROM k) - 1), lambda i: CASE WHEN i = l.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS one_hot
FROM orders JOIN l ON orders.o_orderpriority = l.v
"""
