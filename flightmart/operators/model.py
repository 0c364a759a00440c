"""A cancellation-risk model: logistic regression on booking, flight and passenger features,
trained and applied with Spark MLlib so both run distributed.

Labels: status trimmed and case-folded, 'cancelled' → 1 and 'confirmed' → 0; other statuses
are scored but not trained on. Status never enters the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import booking_instant
from flightmart.operators.joins import hot_keys_by, skew_join
from flightmart.session import checkpoint_root

NUMERIC_FEATURES = ["lead_days", "booked_days", "price", "log_price", "booking_hour",
                    "age", "duration", "has_flight", "has_passenger"]
CATEGORICAL_FEATURES = ["gender", "origin", "destination", "weekday"]


def booking_features(bookings_once: DataFrame, flights: DataFrame, passengers: DataFrame,
                     bookings: DataFrame | None = None) -> DataFrame:
    """One feature row per distinct booking with a parsable booking time.

    Hot flights and passengers are measured on ``bookings`` (the raw rows, cheaper than the
    de-duplicated ones) when given.
    """
    t = booking_instant("booking_date")
    b = (bookings_once.select("booking_id", "flight_id", "passenger_id", "ticket_price",
                              "booking_status", t.alias("t"))
         .where(F.col("t").isNotNull()))
    fl = flights.select("flight_id", F.col("departure_date").alias("_dep"),
                        F.col("arrival_date").alias("_arr"),
                        F.col("origin_airport_id").alias("_o"),
                        F.col("destination_airport_id").alias("_d"))
    px = passengers.select("passenger_id", F.col("dob").alias("_dob"),
                           F.col("gender").alias("_g"))
    source = bookings if bookings is not None else bookings_once
    hot = hot_keys_by(source, ["flight_id", "passenger_id"])
    hot_f, hot_p = hot["flight_id"], hot["passenger_id"]
    j = skew_join(skew_join(b, fl, "flight_id", "left", hot_f), px, "passenger_id", "left",
                  hot_p)
    lead = (F.unix_seconds("_dep") - F.unix_seconds("t")) / F.lit(86400.0)
    price = F.coalesce(F.col("ticket_price"), F.lit(0.0))
    status = F.lower(F.trim(F.col("booking_status")))
    return j.select(
        "booking_id",
        F.when(status == "cancelled", 1.0).when(status == "confirmed", 0.0).alias("label"),
        F.coalesce(lead, F.lit(0.0)).alias("lead_days"),
        (F.unix_seconds("t") / F.lit(86400.0)).alias("booked_days"),
        price.alias("price"),
        F.log1p(F.greatest(price, F.lit(0.0))).alias("log_price"),
        F.hour("t").cast("double").alias("booking_hour"),
        F.coalesce(F.datediff(F.col("t").cast("date"), "_dob") / F.lit(365.25),
                   F.lit(0.0)).alias("age"),
        F.coalesce((F.unix_seconds("_arr") - F.unix_seconds("_dep")) / F.lit(60.0),
                   F.lit(0.0)).alias("duration"),
        F.col("_dep").isNotNull().cast("double").alias("has_flight"),
        F.col("_dob").isNotNull().cast("double").alias("has_passenger"),
        F.coalesce(F.upper(F.trim("_g")), F.lit("?")).alias("gender"),
        F.coalesce(F.col("_o").cast("string"), F.lit("?")).alias("origin"),
        F.coalesce(F.col("_d").cast("string"), F.lit("?")).alias("destination"),
        F.dayofweek("t").cast("string").alias("weekday"),
    )


def is_training_row(booking_id: F.Column, folds: int = 5) -> F.Column:
    """Rows with booking_id mod ``folds`` ≠ 0 train; the rest are held out."""
    return F.pmod(booking_id, F.lit(folds)) != 0


def fit_cancellation_model(features: DataFrame, reg: float = 0.01):
    """Fit indexers, one-hot encoders, scaling and logistic regression on labelled rows."""
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
           for c in CATEGORICAL_FEATURES]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                        outputCols=[f"{c}_oh" for c in CATEGORICAL_FEATURES],
                        handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_num")
    scale = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    allf = VectorAssembler(inputCols=["_num_s"] + [f"{c}_oh" for c in CATEGORICAL_FEATURES],
                           outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            maxIter=50)
    pipeline = Pipeline(stages=[*idx, ohe, num, scale, allf, lr])
    train = features.where(F.col("label").isNotNull() & is_training_row(F.col("booking_id")))
    return pipeline.fit(train)


def score(model, features: DataFrame) -> DataFrame:
    """booking_id and the predicted probability of cancellation for every row."""
    return (model.transform(features)
            .select("booking_id",
                    vector_to_array("probability")[1].cast("double").alias("p_cancel")))


def cancellation_risk(bookings_once: DataFrame, flights: DataFrame, passengers: DataFrame,
                      bookings: DataFrame | None = None) -> DataFrame:
    """Fit on the training fold and score every booking with a parsable time.

    Features are checkpointed once, so the several passes of fitting and the scoring pass
    read stored rows instead of recomputing the joins.
    """
    checkpoint_root(bookings_once.sparkSession)
    feats = booking_features(bookings_once, flights, passengers, bookings).checkpoint(
        eager=True)
    model = fit_cancellation_model(feats)
    return score(model, feats)
