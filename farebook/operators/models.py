"""Customer segments and propensity scores with Spark ML.

Features are built with DataFrame aggregations at customer or booking grain; models are Spark
ML estimators, trained and applied on executors. Categorical inputs with open-ended values
(destinations, channels, age bands) go through feature hashing, so no dictionary of values is
ever built on the driver. Training and scoring sets are split by time: a model learns from
cases whose outcome could already be observed and scores the newest ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebook.operators.customers import customer_dim
from farebook.operators.tickets import booking_net_status, customer_purchase_counts, fill_destination
from farebook.schema import BOOKING_KEYS, STATUS_APPROVED, STATUS_CANCELED
from farebook.sources.tables import materialize

HASHED_FEATURES = 1 << 12


def _latest_date(tickets: DataFrame) -> F.Column:
    return tickets.select(F.max("purchase_date")).scalar()


# --- segments --------------------------------------------------------------------------------


def rfm_features(tickets: DataFrame) -> DataFrame:
    """Per buying customer (non-NULL id with an approved ticket): days since the last purchase,
    valid purchases and approved tickets."""
    counts = customer_purchase_counts(booking_net_status(tickets)).select("customer_id", "total_purchases")
    per_customer = (
        tickets.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("_last"),
            F.count_if(F.col("sale_status") == F.lit(STATUS_APPROVED)).alias("ticket_volume"),
        )
        .where(F.col("ticket_volume") > 0)
    )
    latest = _latest_date(tickets)
    return per_customer.join(counts, "customer_id", "left").select(
        "customer_id",
        F.datediff(latest, F.col("_last")).cast("int").alias("recency_days"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("bigint").alias("frequency"),
        F.col("ticket_volume").cast("bigint"),
    )


def registered_bands(profiles: DataFrame) -> DataFrame:
    """One age band for each registered customer, the least where its records differ."""
    dim = customer_dim(profiles).where(F.col("customer_id").isNotNull())
    return dim.groupBy("customer_id").agg(F.min("age_band").alias("age_band"))


def customer_segments(tickets: DataFrame, profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments of buying customers by recency, frequency and ticket volume (KMeans on
    log-scaled, standardised features), with the age band that the register gives, to describe
    them by (NULL: not registered). A customer without a dated purchase gets the largest recency
    seen, i.e. counts as least recent. The features are written once and read by every step."""
    feats = materialize(tickets.sparkSession, rfm_features(tickets), "segment-features")
    max_recency = feats.select(F.max("recency_days")).scalar()
    prepared = feats.select(
        "*",
        F.log1p(F.coalesce(F.col("recency_days"), max_recency).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.col("ticket_volume").cast("double")).alias("_v"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_v"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(prepared)
    return (
        model.transform(prepared)
        .join(registered_bands(profiles), "customer_id", "left")
        .select("customer_id", "recency_days", "frequency", "ticket_volume", F.col("segment").cast("int"), "age_band")
    )


# --- shared pieces of the propensity models -------------------------------------------------


def _bookings(tickets: DataFrame) -> DataFrame:
    """One row per booking with a customer, a reference and an approved ticket: first date, seats,
    legs, channel, destination, validity, and the day on which a cancelled booking was known to be so.
    They are written once, as training, scoring and the customers' history all read them.

    Everything but the last two comes from approved tickets alone, which stay as they are when the
    booking is cancelled later, so these columns tell nothing about its outcome."""
    t = fill_destination(tickets).where(F.col("customer_id").isNotNull() & F.col("booking_ref").isNotNull())
    t = t.repartition(*BOOKING_KEYS)  # the distinct legs are then counted without shuffling again
    approved = F.col("sale_status") == F.lit(STATUS_APPROVED)
    canceled = F.col("sale_status") == F.lit(STATUS_CANCELED)
    cancellations = F.count_if(canceled)
    known = F.max(F.when(canceled, F.greatest("purchase_date", F.to_date("landed_at"))))
    found = (
        t.groupBy(*BOOKING_KEYS)
        .agg(
            F.min(F.when(approved, F.col("purchase_date"))).alias("booking_date"),
            F.count_if(approved).alias("seats"),
            F.count_distinct(F.when(approved, F.col("destination"))).alias("legs"),
            # One representative channel and destination per booking, chosen by hash so the
            # aggregation stays fixed-width; the models only need a stable category value.
            F.min(F.when(approved, F.xxhash64("purchase_type"))).cast("string").alias("channel"),
            F.min(F.when(approved, F.xxhash64("destination"))).cast("string").alias("destination"),
            (F.count_if(approved) > cancellations).cast("int").alias("is_valid"),
            known.alias("_last_cancellation"),
        )
        .where((F.col("seats") > 0) & F.col("booking_date").isNotNull())
        .withColumn("cancelled_on", F.when(F.col("is_valid") == 0, F.col("_last_cancellation")))
        .drop("_last_cancellation")
    )
    return materialize(tickets.sparkSession, found, "bookings")


def _classifier(numeric: list[str], categorical: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=numeric + categorical, outputCol="_features", numFeatures=HASHED_FEATURES,
                          categoricalCols=categorical),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def _probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1].alias("probability")


def held_out_auc(model, test: DataFrame) -> float:
    """Area under the ROC curve of a fitted pipeline on rows it was not trained on."""
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(model.transform(test))


# --- repurchase -------------------------------------------------------------------------------


def first_purchases(tickets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per customer, the first valid booking with its features, the customer's age band and
    days since signup, and the date of the second valid booking (NULL if none yet)."""
    valid = _bookings(tickets).where(F.col("is_valid") == 1)
    order = Window.partitionBy("customer_id").orderBy("booking_date", "booking_ref")
    ranked = valid.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= 2)
    # Both bookings stand side by side in the same task, so the second date needs no join.
    firsts = ranked.withColumn("second_date", F.lead("booking_date").over(order)).where(F.col("_n") == 1).drop("_n")
    signups = profiles.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("signup_date").alias("_signup")
    )
    return (
        firsts.join(registered_bands(profiles), "customer_id", "left")
        .join(signups, "customer_id", "left")
        .withColumn("age_band", F.coalesce("age_band", F.lit("unregistered")))
        .withColumn("signup_days", F.coalesce(F.datediff("booking_date", "_signup"), F.lit(-1)).cast("double"))
        .drop("_signup")
    )


REPURCHASE_NUMERIC = ["seats", "legs", "signup_days"]
REPURCHASE_CATEGORICAL = ["channel", "age_band"]


def repurchase_training_set(firsts: DataFrame, latest, horizon_days: int) -> DataFrame:
    """First purchases old enough for `horizon_days` of later history, labelled 1 when a second
    valid booking followed within the horizon."""
    cutoff = F.date_sub(F.lit(latest), horizon_days)
    return firsts.where(F.col("booking_date") <= cutoff).withColumn(
        "label",
        (F.col("second_date").isNotNull() & (F.datediff("second_date", "booking_date") <= horizon_days)).cast("double"),
    )


def repurchase_propensity(tickets: DataFrame, profiles: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Probability that each current first-time buyer (exactly one valid booking) makes a second
    valid purchase within `horizon_days`, from a model trained on older first purchases."""
    firsts = materialize(tickets.sparkSession, first_purchases(tickets, profiles), "first-purchases")
    latest = _latest_date(tickets)
    train = repurchase_training_set(firsts, latest, horizon_days)
    model = _classifier(REPURCHASE_NUMERIC, REPURCHASE_CATEGORICAL).fit(train)
    current = firsts.where(F.col("second_date").isNull())
    scored = model.transform(current)
    return scored.select(
        "customer_id", F.col("booking_ref").alias("first_booking_ref"), F.col("booking_date").alias("first_purchase_date"),
        _probability(scored),
    )


# --- cancellation -----------------------------------------------------------------------------


def booking_history(bookings: DataFrame) -> DataFrame:
    """Each booking with what was known of its customer on the days before it: earlier bookings, and
    earlier bookings whose cancellation had arrived by then. Counts come from a running sum over
    the per-day table of each customer, which holds one row per date, so a hot account never
    lands whole in one task."""
    made = bookings.select("customer_id", F.col("booking_date").alias("_day"), F.lit(1).alias("_made"), F.lit(0).alias("_lost"))
    lost = bookings.where(F.col("cancelled_on").isNotNull()).select(
        "customer_id", F.col("cancelled_on").alias("_day"), F.lit(0).alias("_made"), F.lit(1).alias("_lost")
    )
    per_day = made.unionByName(lost).groupBy("customer_id", "_day").agg(F.sum("_made").alias("_made"), F.sum("_lost").alias("_lost"))
    before = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "customer_id",
        F.col("_day").alias("booking_date"),
        F.coalesce(F.sum("_made").over(before), F.lit(0)).cast("double").alias("prior_bookings"),
        F.coalesce(F.sum("_lost").over(before), F.lit(0)).cast("double").alias("prior_cancelled"),
    )
    return bookings.join(per_day, ["customer_id", "booking_date"])


CANCEL_NUMERIC = ["seats", "legs", "prior_bookings", "prior_cancelled"]
CANCEL_CATEGORICAL = ["channel", "destination"]


def cancellation_sets(tickets: DataFrame, new_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Bookings split by date: older ones labelled (1 = cancelled, not valid) for training, those of
    the last `new_days` days to score."""
    b = booking_history(_bookings(tickets))
    b = materialize(tickets.sparkSession, b.withColumn("label", (1 - F.col("is_valid")).cast("double")), "booking-history")
    cutoff = F.date_sub(F.lit(_latest_date(tickets)), new_days)
    return b.where(F.col("booking_date") <= cutoff), b.where(F.col("booking_date") > cutoff)


def cancellation_propensity(tickets: DataFrame, new_days: int = 90) -> DataFrame:
    """Probability that each booking of the last `new_days` days ends cancelled, from channel,
    destination, party size, legs and the customer's earlier bookings and cancellations."""
    train, new = cancellation_sets(tickets, new_days)
    model = _classifier(CANCEL_NUMERIC, CANCEL_CATEGORICAL).fit(train)
    scored = model.transform(new)
    return scored.select("customer_id", "booking_ref", "booking_date", _probability(scored))
