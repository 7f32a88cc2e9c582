"""Exact token counting that skips BPE merges for pre-tokens known to encode as a single token."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gangway.llm.arrays import Ragged
from gangway.llm.byte_bpe import Vocabulary
from gangway.llm.pretokens import pre_tokenize
from gangway.llm.workers import make_arrow_udf, sanitize_text


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode as exactly one token on their own.

    Vocabulary membership is not sufficient: an earlier merge can consume a byte needed to form the
    full string. Each string is therefore encoded once to check.
    """
    strings = vocabulary.tokens.to_binary().filter(vocabulary.tokens.lengths > 0)
    return strings.filter(vocabulary.encode(strings).lengths == 1)


def _count_tokens_per_text(
    texts: pa.Array, vocabulary: Vocabulary, single_token_strings: pa.Array
) -> pa.Array:
    pre_tokens = pre_tokenize(texts, vocabulary.specials)
    needs_merging = ~pc.is_in(pre_tokens.distinct, single_token_strings).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(pre_tokens.distinct), np.int64)
    counts[needs_merging] = vocabulary.encode(
        pre_tokens.distinct.filter(needs_merging)
    ).lengths
    return pa.array(
        Ragged(counts[pre_tokens.texts.values], pre_tokens.texts.offsets).sums()
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, without a shuffle.

    No BOS or EOS tokens are added, and a special token inside a text counts as one token. Null and
    empty texts have zero tokens. All rows, including duplicates, and all other columns are preserved;
    an existing `n_tokens` column is overwritten. Only vocabulary data is broadcast to the executors.
    """
    spark = docs.sparkSession
    broadcast_vocabulary = spark.sparkContext.broadcast(
        (vocabulary, find_single_token_strings(vocabulary))
    )
    count_udf = make_arrow_udf(
        spark,
        lambda texts: _count_tokens_per_text(texts, *broadcast_vocabulary.value),
        "long",
    )
    return docs.withColumn("n_tokens", count_udf(sanitize_text(text_col)))
