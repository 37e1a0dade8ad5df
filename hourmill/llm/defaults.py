"""Default parameters for the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import SparkSession

from hourmill.llm.mixing import MixtureConfig, cycle_weights

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
RECIPE = MixtureConfig(weigh=cycle_weights(5, 2, 1), budget=1.5, most_epochs=2)
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONFIG_KEY = "spark.hourmill.surrogate.secret"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's secret for surrogates. The default is public and for testing only."""
    return spark.conf.get(SECRET_CONFIG_KEY, "public example key")
