"""Predict a device's BGP state (up, down or flapping) from its load metrics."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit, timestamp_micros

from peerscope.functions.numbers import is_finite
from peerscope.functions.times import Instant, epoch_ns
from peerscope.operators.metrics import BGP_LABELS

MEASUREMENTS = ("cpu_usage", "mem_usage", "packet_loss", "latency_ms")


def predict_bgp_state(metrics: DataFrame, score_from: Instant) -> DataFrame:
    """Train on labelled samples before ``score_from``, and return those at or after it with ``predicted_state``.

    The model is an unregularized multinomial logistic regression on the four ``MEASUREMENTS``. Samples
    with a missing feature are dropped. If the training set is empty, every prediction is ``up``.
    """
    valid_samples = metrics.dropna(subset=["ts", *MEASUREMENTS]).filter(
        is_finite("latency_ms")
    )
    in_scoring_period = col("ts") >= timestamp_micros(lit(epoch_ns(score_from) // 1000))
    labels = lit(list(BGP_LABELS))

    training = valid_samples.filter(
        ~in_scoring_period & col("bgp_state").isin(*BGP_LABELS)
    )
    if training.isEmpty():
        return valid_samples.filter(in_scoring_period).withColumn(
            "predicted_state", labels[0]
        )

    assembler = VectorAssembler(inputCols=list(MEASUREMENTS), outputCol="features")
    examples = assembler.transform(training).withColumn(
        "label", array_position(labels, col("bgp_state")) - 1
    )
    model = LogisticRegression(
        family="multinomial", rawPredictionCol="", probabilityCol=""
    ).fit(examples)
    scored = model.transform(
        assembler.transform(valid_samples.filter(in_scoring_period))
    )
    return scored.select(
        *metrics.columns,
        get(labels, col("prediction").cast("int")).alias("predicted_state")
    )
