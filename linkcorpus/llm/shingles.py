"""Build per-document shingle sets, reduced to the fields needed for an exact similarity join."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from linkcorpus.llm.arrays import Ragged, argsort_hashes, mark_run_starts, splitmix64
from linkcorpus.llm.count_min import DocumentBlocks, CountMin
from linkcorpus.llm.rows import document_key
from linkcorpus.llm.words import Words

_SHINGLE_SETS_SCHEMA = (
    "key string, doc_id bigint, node bigint, n_shingles bigint, novelty double, digest binary, "
    "n_indexed bigint, shared array<bigint>, prefix array<bigint>, counts binary"
)


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


class _BlockShingles:
    """Inverted index from a block's distinct shingles, as 64-bit tokens, to their documents."""

    def __init__(self, docs: pa.Table, width: int) -> None:
        self._docs = docs
        words = Words(docs["text"], lower=True)
        starts = words.windows(width)
        tokens = [words.fingerprints(starts, width)[0]]
        doc_indices = [words.owners[starts]]
        for length in np.intersect1d(words.counts, np.arange(1, width)).tolist():
            doc_indices.append(np.flatnonzero(words.counts == length))
            short_doc_words = Words(docs["text"].take(doc_indices[-1]), lower=True)
            tokens.append(
                short_doc_words.fingerprints(short_doc_words.offsets[:-1], length)[0]
            )
        tokens = splitmix64(np.concatenate(tokens))
        order = argsort_hashes(tokens)
        tokens = tokens[order]
        doc_indices = np.concatenate(doc_indices)[order]
        is_first = mark_run_starts(tokens, doc_indices)
        self._tokens = tokens[is_first]
        self._owners = doc_indices[is_first]
        run_starts = np.flatnonzero(mark_run_starts(self._tokens))
        self.distinct = self._tokens[run_starts]
        self.document_counts = np.diff(run_starts, append=len(self._tokens))

    def describe(
        self, estimates: np.ndarray, threshold: Fraction, n_buckets: int
    ) -> pa.Table:
        """Return one row per document, given upper bounds on each token's document frequency."""
        n_docs = len(self._docs)
        frequencies = np.repeat(estimates, self.document_counts)
        sizes = np.bincount(self._owners, minlength=n_docs)
        n_unique = np.bincount(self._owners[frequencies == 1], minlength=n_docs)
        # Unique tokens sort first in every prefix, and are omitted because they cannot match.
        n_prefix = sizes - _ceil_fraction(sizes, threshold) + 1 - n_unique
        n_indexed = (
            sizes
            - _ceil_fraction(sizes, 2 * threshold / (1 + threshold))
            + 1
            - n_unique
        )
        is_candidate = (sizes > 0) & (n_prefix > 0)

        selected = np.flatnonzero((frequencies > 1) & is_candidate[self._owners])
        selected = selected[np.lexsort((frequencies[selected], self._owners[selected]))]
        shared = Ragged.from_lengths(
            self._tokens[selected].view(np.int64), (sizes - n_unique) * is_candidate
        )
        nodes = (self._docs["node"][0].as_py() << 32) + np.arange(n_docs)
        digests, first_row_by_digest = [None] * n_docs, {}
        for row in np.flatnonzero(is_candidate).tolist():
            # A set with a unique token cannot equal another, so append its node id to the digest.
            digests[row] = xxh3_128_digest(shared[row]) + (
                nodes[row].tobytes() if n_unique[row] else b""
            )
            first_row_by_digest.setdefault(digests[row], row)

        is_first = np.isin(np.arange(n_docs), list(first_row_by_digest.values()))
        shared = shared.keep(is_first[shared.owners])
        doc_indices = shared.owners
        prefix = shared.keep(
            np.arange(len(doc_indices)) - shared.offsets[doc_indices]
            < n_prefix[doc_indices]
        )
        counts = np.bincount(
            doc_indices * n_buckets + shared.values % n_buckets,
            minlength=n_docs * n_buckets,
        )
        vectors = Ragged(
            counts.astype(np.int32), np.arange(n_docs + 1) * n_buckets
        ).to_binary()
        return pa.table(
            {
                "key": self._docs["key"],
                "doc_id": self._docs["doc_id"],
                "node": nodes,
                "n_shingles": sizes,
                "novelty": n_unique / np.maximum(sizes, 1),
                "digest": pa.array(digests, pa.binary()),
                "n_indexed": n_indexed,
                "shared": shared.to_lists(),
                "prefix": prefix.to_lists(),
                "counts": pc.if_else(is_first, vectors, None),
            }
        )


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, n_buckets: int, block_bytes: int
) -> DataFrame:
    """Summarise the shingle set of every row. Materialise the result before reading it twice.

    Each row has ``key``, ``doc_id``, a unique ``node`` id, ``n_shingles``, and ``novelty``, the
    fraction of shingles that a corpus-wide sketch proves unique to the row. Equal sets have the
    same ``digest``; it is null if the set is empty or too novel to reach ``threshold`` with any
    other.

    The first row per digest in each block, and therefore the digest's smallest node, also has:
    ``shared``, its non-unique tokens in ascending frequency; ``counts``, their count vector over
    ``n_buckets`` hash buckets; and ``prefix``, the leading tokens used for prefix filtering. If two
    sets are similar, one of the first ``n_indexed`` tokens of the smaller set is in the prefix of
    the larger (Xiao et al., 2008).
    """
    keyed_docs = docs.select(
        document_key().alias("key"), F.col("doc_id").cast("bigint"), "text"
    )
    blocks = DocumentBlocks(keyed_docs, block_bytes)
    sketch = CountMin.for_words_of(blocks, ceiling=65_535)

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles = _BlockShingles(block, width)
        return shingles.distinct, shingles.document_counts

    def describe_block(block: pa.Table, counters: pa.Table) -> pa.Table:
        shingles = _BlockShingles(block, width)
        return shingles.describe(
            sketch.estimates(shingles.distinct, counters), threshold, n_buckets
        )

    return blocks.apply_with(
        sketch.count(blocks, count_shingles), describe_block, _SHINGLE_SETS_SCHEMA
    )
