"""Production settings shared by the named queries and the corpus pipeline."""

import warnings

from pyspark.sql import SparkSession

DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
PASSAGE_WORDS = 35
NUM_SHARDS = 24

# Source weights, cycled over the sources in name order; the mix size as a multiple of the corpus
# size; and the maximum number of times the mix may use each word.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Spark config key and default for the secret used to derive surrogates. The default is public and
# only makes runs reproducible: anyone can use it to verify a guess at an original value.
SURROGATE_SECRET_CONF = ("spark.daybrief.surrogateSecret", "daybrief")


def get_surrogate_key(spark: SparkSession) -> bytes:
    conf_key, public_default = SURROGATE_SECRET_CONF
    if (secret := spark.conf.get(conf_key, public_default)) == public_default:
        warnings.warn(
            f"the surrogates' key is public; set {conf_key} to a secret", stacklevel=2
        )
    return secret.encode()
