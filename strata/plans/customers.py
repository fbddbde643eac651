"""Customer history, identity and segmentation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import (decode_gender, decode_marital_status, erp_customer_key, normalized_key,
                              trim_spaces)
from strata.operators.components import connected_components
from strata.operators.history import first_per_group, tiebreak
from strata.sources.shared import stored

SCD2_SCHEMA = ("cst_id bigint, valid_from date, valid_to date, is_current boolean, cst_key string, first_name string, "
               "last_name string, marital_status string, gender string")
SCD2_COLUMNS = [column.split()[0] for column in SCD2_SCHEMA.split(", ")]


def customer_versions(bronze: DataFrame) -> DataFrame:
    """Cleansed customer versions, one per (cst_id, cst_create_date)."""
    df = bronze.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
    df = first_per_group(df, [F.col("cst_id"), F.col("cst_create_date")],
                         tiebreak(df, ["cst_id", "cst_create_date"]))
    return df.select(
        "cst_id", F.col("cst_create_date").alias("valid_from"),
        trim_spaces("cst_key").alias("cst_key"),
        trim_spaces("cst_firstname").alias("first_name"), trim_spaces("cst_lastname").alias("last_name"),
        decode_marital_status("cst_marital_status").alias("marital_status"),
        decode_gender("cst_gndr").alias("gender"))


def close_periods(versions: DataFrame) -> DataFrame:
    """Validity end and current flag per customer (a customer has few versions)."""
    nxt = F.lead("valid_from").over(Window.partitionBy("cst_id").orderBy("valid_from"))
    return versions.withColumn("__next", nxt).select(
        "cst_id", "valid_from", F.date_sub("__next", 1).alias("valid_to"),
        F.col("__next").isNull().alias("is_current"),
        "cst_key", "first_name", "last_name", "marital_status", "gender")


def customer_scd2_history(bronze: DataFrame) -> DataFrame:
    """Type-2 history of every customer from all delivered versions."""
    return close_periods(customer_versions(bronze))


def history_as_of(history: DataFrame, day) -> DataFrame:
    """Each customer's version in force on ``day`` (a plain filter on the
    validity period: periods neither overlap nor leave gaps)."""
    d = F.lit(day)
    return history.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d))) \
        .drop("valid_to", "is_current")


def merge_customer_history(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a later customer delivery into an existing type-2 history.

    Only customers present in the delivery are touched: their stored versions
    and the new ones are combined (a version already stored wins, so merging
    the same delivery twice changes nothing) and their periods re-closed.
    All other customers' rows pass through unchanged.
    """
    new = customer_versions(delivery)
    touched = new.select("cst_id").distinct()
    old_touched = history.join(touched, "cst_id", "left_semi").select(*new.columns)
    fresh = new.join(old_touched.select("cst_id", "valid_from"), ["cst_id", "valid_from"], "left_anti")
    untouched = history.join(touched, "cst_id", "left_anti").select(*SCD2_COLUMNS)
    return untouched.unionByName(close_periods(old_touched.unionByName(fresh)).select(*SCD2_COLUMNS))


def _links(bronze_customers: DataFrame) -> DataFrame:
    return (bronze_customers.where(F.col("cst_id").isNotNull() & F.col("cst_key").isNotNull())
            .select("cst_id", normalized_key("cst_key").alias("key")).distinct())


def connected_ids(links: DataFrame) -> DataFrame:
    """Smallest id of each group of ids that shared keys connect, chains included."""
    first = links.groupBy("key").agg(F.min("cst_id").alias("first"))
    found = connected_components(links.join(first, "key"), "cst_id", "first")
    return found.select(F.col("node").alias("cst_id"), F.col("component").alias("label"))


def customer_identity_resolution(spark: SparkSession, bronze_customers: DataFrame,
                                 demographics: DataFrame, locations: DataFrame) -> DataFrame:
    links = _links(bronze_customers)
    labels = connected_ids(links)
    ids = bronze_customers.where(F.col("cst_id").isNotNull()).select("cst_id").distinct()
    clusters = ids.join(labels, "cst_id", "left").select(
        "cst_id", F.coalesce("label", "cst_id").alias("cluster_id"))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    key_cluster = links.join(labels, "cst_id").select("key", F.col("label").alias("cluster_id")).distinct()
    demo = (demographics.where(F.col("cid").isNotNull()).groupBy(erp_customer_key("cid").alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))
    loc = (locations.where(F.col("cid").isNotNull()).groupBy(normalized_key("cid").alias("key"))
           .agg(F.count(F.lit(1)).alias("n")))
    demo_rows = key_cluster.join(demo, "key").groupBy("cluster_id").agg(F.sum("n").alias("demographics_rows"))
    loc_rows = key_cluster.join(loc, "key").groupBy("cluster_id").agg(F.sum("n").alias("location_rows"))
    zero = F.lit(0).cast("bigint")
    return (clusters.join(sizes, "cluster_id").join(demo_rows, "cluster_id", "left")
            .join(loc_rows, "cluster_id", "left")
            .select("cst_id", "cluster_id", "cluster_size",
                    F.coalesce(F.col("demographics_rows").cast("bigint"), zero).alias("demographics_rows"),
                    F.coalesce(F.col("location_rows").cast("bigint"), zero).alias("location_rows")))


def fuzzy_duplicate_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customer records with different ids that probably describe one person.

    Records are grouped by a fingerprint: the sounds of the first and last
    names (Soundex, so spelling variants meet) plus the ERP birth date, or the
    create date when no birth date is known.  Groups holding more than one
    id are reported, one row per record with the group's smallest id and its
    size; no pairs are generated, so a large group costs no more than its rows.
    """
    demo = (demographics.where(F.col("cid").isNotNull())
            .select(erp_customer_key("cid").alias("__key"), "bdate"))
    demo = first_per_group(demo, [F.col("__key")], [F.col("bdate").asc_nulls_last()])
    df = (customers.where(F.col("cst_id").isNotNull())
          .withColumn("__key", normalized_key("cst_key"))
          .join(demo, "__key", "left"))
    first = F.upper(F.trim("cst_firstname"))
    last = F.upper(F.trim("cst_lastname"))
    usable = (F.length(first) > 0) & (F.length(last) > 0)
    day = F.coalesce("bdate", "cst_create_date")
    fp = F.concat_ws("|", F.soundex(first), F.soundex(last), day.cast("string"))
    keyed = df.where(usable & day.isNotNull()).withColumn("fingerprint", fp)
    grouped = keyed.groupBy("fingerprint").agg(F.min("cst_id").alias("group_id"),
                                               F.count_distinct("cst_id").alias("group_ids"))
    out = keyed.join(grouped.where(F.col("group_ids") > 1), "fingerprint")
    return out.select("group_id", "cst_id", "cst_key", "cst_firstname", "cst_lastname",
                      F.col("bdate").alias("birth_date"), "cst_create_date", "fingerprint", "group_ids")


def customer_segments_kmeans(rfm: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means segments on standardised log recency, frequency and spend (Spark ML)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = rfm.select(
        "sls_cust_id", "recency_days", "frequency", "monetary",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0)).cast("double")).alias("__r"),
        F.log1p(F.col("frequency").cast("double")).alias("__f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("__m"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["__r", "__f", "__m"], outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__x", withMean=True, withStd=True),
        KMeans(featuresCol="__x", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])
    feats = stored(feats, "segment-features")  # scaling, clustering and scoring each read them
    model = pipe.fit(feats)
    return model.transform(feats).select("sls_cust_id", "recency_days", "frequency", "monetary",
                                         F.col("segment").cast("int").alias("segment"))


def order_habits(sales: DataFrame, day: dt.date, horizon: int) -> DataFrame:
    """Each customer's orders before ``day``, and whether one came within ``horizon`` days from it."""
    date = F.col("sls_order_dt")
    last_day = day + dt.timedelta(days=horizon - 1)
    habits = (sales.where(F.col("sls_cust_id").isNotNull() & (date <= F.lit(last_day))).groupBy("sls_cust_id")
              .agg(F.count_distinct(F.when(date < F.lit(day), F.col("sls_ord_num"))).alias("orders_before"),
                   F.max(F.when(date < F.lit(day), date)).alias("last_order"), F.min(date).alias("first_order"),
                   F.bool_or(date >= F.lit(day)).alias("returned")))
    return habits.where(F.col("last_order").isNotNull())


def customer_return_scores(sales: DataFrame, day: dt.date, horizon: int = 90) -> DataFrame:
    """How likely each customer is to order within ``horizon`` days from ``day``.

    A logistic regression learns from the ``horizon`` days before ``day`` which
    customers came back, by how often, how long and how lately they had ordered;
    nothing dated later reaches a score.  When all or none of them came back,
    every customer gets the smoothed share that did.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    def described(at: dt.date) -> DataFrame:
        idle, known = F.datediff(F.lit(at), "last_order"), F.datediff(F.lit(at), "first_order")
        return order_habits(sales, at, horizon).withColumns({
            "label": F.col("returned").cast("double"), "idle": F.log(idle.cast("double")), "known": F.log(known.cast("double")),
            "orders": F.log(F.col("orders_before").cast("double"))})

    examples = stored(described(day - dt.timedelta(days=horizon)), "order-habits")
    n, came_back = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = described(day)
    if 0 < came_back < n:
        steps = [VectorAssembler(inputCols=["idle", "known", "orders"], outputCol="features"),
                 LogisticRegression(regParam=1e-3)]
        now = Pipeline(stages=steps).fit(examples).transform(now)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit((came_back + 1) / (n + 2))
    return now.select("sls_cust_id", "orders_before", "last_order", "returned", score.alias("score"))
