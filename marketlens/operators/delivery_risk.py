"""How likely an order is to arrive late, judged by what is known when it is placed.

A logistic regression on the promised delivery time, the distance between the
states of buyer and sellers, and the size and value of the order. It is trained by
Spark on all delivered orders up to a cutoff and kept as a file, so later orders
are scored without training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import is_delivered, late_delivery, ntz_literal, to_double

NUMBERS = ("promised_days", "promised_days_squared", "no_promise", "nb_items", "no_items", "log_weight", "log_value",
           "share_from_same_state")


def purchase_features(orders: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame,
                      sellers: DataFrame) -> DataFrame:
    """``order_id``, the buyer's state and ``NUMBERS`` for each order; none is NULL.

    Only values known at purchase are read: the promised date, the buyer, and
    the lines with their products and sellers. What is missing counts as an average promise
    of three weeks or as nothing, with a mark of its own.
    """
    placed = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"),
        (F.datediff("order_estimated_delivery_date", "order_purchase_timestamp") / 7.0 - 3).alias("promise"))
    items = (lines.join(products.select("product_id", "product_weight_g"), "product_id", "left")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .groupBy("order_id", "seller_state").agg(F.count("*").alias("n"), F.sum("product_weight_g").alias("weight"),
                                                      F.sum("price").alias("value")))
    known = placed.join(items, "order_id", "left").groupBy("order_id").agg(
        F.first("customer_state").alias("customer_state"), F.first("promise").alias("promise"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("nb_items"), F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
        F.coalesce(F.sum(F.when(F.col("seller_state") == F.col("customer_state"), F.col("n"))), F.lit(0)).alias("near"))
    promise = F.coalesce("promise", F.lit(0.0))
    return known.select(
        "order_id", "customer_state", promise.alias("promised_days"), (promise * promise).alias("promised_days_squared"),
        F.col("promise").isNull().cast("double").alias("no_promise"), to_double("nb_items").alias("nb_items"),
        (F.col("nb_items") == 0).cast("double").alias("no_items"),
        F.log1p(F.greatest(to_double("weight"), F.lit(0.0))).alias("log_weight"),
        F.log1p(F.greatest(to_double("value"), F.lit(0.0))).alias("log_value"),
        (to_double("near") / F.greatest("nb_items", F.lit(1))).alias("share_from_same_state"))


def delivered_by(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``order_id, label`` of the orders delivered before ``cutoff``: 1 if late, else 0."""
    end = ntz_literal(cutoff)
    done = orders.where(is_delivered() & (F.col("order_purchase_timestamp") < end) & (F.col("order_delivered_customer_date") < end))
    return done.select("order_id", to_double(late_delivery("order_delivered_customer_date", "order_estimated_delivery_date")).alias("label"))


def fit_delivery_risk(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Learn the risk from the features of the labelled orders; states never seen get a place of their own."""
    known = features.join(labels, "order_id")
    steps = [StringIndexer(inputCol="customer_state", outputCol="state_no", handleInvalid="keep"),
             OneHotEncoder(inputCol="state_no", outputCol="state"),
             VectorAssembler(inputCols=[*NUMBERS, "state"], outputCol="features"),
             LogisticRegression(regParam=0.003, maxIter=60)]
    return Pipeline(stages=steps).fit(known)


def delivery_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``order_id, late_risk`` of each order in ``features``, from 0 to 1."""
    return model.transform(features).select("order_id", vector_to_array("probability")[1].alias("late_risk"))
