"""Term extraction and sparse TF-IDF vectors.

A word is a lowercased run of letters and digits. Its terms are the word itself and its prefixes of
four to seven characters, suffixed with ``*``. These prefixes act as language-independent stems.
A single word may match a stem by chance, and cosine similarity cannot distinguish one occurrence
from many. Each additional distinct word with that stem in a text therefore counts towards an extra
term, suffixed with ``*+``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postpulse.llm.batches import concat_ranges

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK, FORMS_MARK = "*", "+"
WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
TERM_SLICE_BYTES = 2 << 20
END_SENTINEL = 1 << 30


class SparseTermMatrix(NamedTuple):
    """A document-term matrix in coordinate (COO) format, sorted by ``row`` and ``term``."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseTermMatrix]:
    """Return the vocabulary (by default, all terms found) and each text's term frequencies."""
    base_vocabulary = (
        None if vocabulary is None else pc.ascii_rtrim(vocabulary, FORMS_MARK).unique()
    )
    base_terms, counts, form_counts = _count_words_and_stems(texts, base_vocabulary)
    is_multi_form = form_counts > 1
    stem_ids, stem_indices = np.unique(counts.term[is_multi_form], return_inverse=True)
    form_terms = pc.binary_replace_slice(
        base_terms.take(stem_ids), END_SENTINEL, END_SENTINEL, FORMS_MARK
    )
    all_terms = pa.concat_arrays([base_terms, form_terms])
    rows = np.append(counts.row, counts.row[is_multi_form])
    term_ids = np.append(counts.term, len(base_terms) + stem_indices)
    values = np.append(counts.value, form_counts[is_multi_form] - 1)
    if vocabulary is None:
        vocabulary = all_terms
    else:
        term_ids = _vocabulary_indices(all_terms, vocabulary)[term_ids]
    valid_indices = np.flatnonzero(term_ids >= 0)
    order = valid_indices[
        np.argsort((rows * len(vocabulary) + term_ids)[valid_indices], kind="stable")
    ]
    return vocabulary, SparseTermMatrix(rows[order], term_ids[order], values[order])


def tfidf_vectors(counts: SparseTermMatrix, idf: np.ndarray) -> SparseTermMatrix:
    """Weight each term by ``(1 + ln count) * idf`` and L2-normalise each row."""
    weights = (1 + np.log(counts.value)) * idf[counts.term]
    norms = np.sqrt(np.bincount(counts.row, weights**2))
    return counts._replace(value=weights / norms[counts.row])


def _count_words_and_stems(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, SparseTermMatrix, np.ndarray]:
    """Return the vocabulary (all terms if ``None``), term counts and distinct words per count."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    # Dictionary-encode so that the expensive steps run once per distinct token and word.
    encoded_tokens = tokens.flatten().dictionary_encode()
    words, parent_token_ids = _split_into_words(encoded_tokens.dictionary)
    encoded_words = words.dictionary_encode()
    terms, parent_word_ids = _expand_to_terms(encoded_words.dictionary)
    if vocabulary is None:
        encoded_terms = terms.dictionary_encode()
        vocabulary = encoded_terms.dictionary
        term_ids = encoded_terms.indices.to_numpy()
    else:
        term_ids = _vocabulary_indices(terms, vocabulary)
    term_ids, parent_word_ids = term_ids[term_ids >= 0], parent_word_ids[term_ids >= 0]

    word_ids = encoded_words.indices.to_numpy()
    has_terms = np.isin(word_ids, parent_word_ids, kind="table")
    token_indices, word_ids = _lookup(
        encoded_tokens.indices.to_numpy(),
        parent_token_ids[has_terms],
        word_ids[has_terms],
    )
    rows = tokens.value_parent_indices().to_numpy()[token_indices]
    width = max(len(words), len(vocabulary), 1)
    cell_keys, word_counts = np.unique(rows * width + word_ids, return_counts=True)

    cell_indices, cell_term_ids = _lookup(cell_keys % width, parent_word_ids, term_ids)
    cell_keys, inverse, form_counts = np.unique(
        cell_keys[cell_indices] // width * width + cell_term_ids,
        return_inverse=True,
        return_counts=True,
    )
    counts = np.bincount(inverse, word_counts[cell_indices]).astype(np.int64)
    return (
        vocabulary,
        SparseTermMatrix(*np.divmod(cell_keys, width), counts),
        form_counts,
    )


def _lookup(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``query_keys`` to ``keys`` and return the query index and value of each match."""
    sizes = np.bincount(keys, minlength=query_keys.max(initial=0) + 1)
    indices = np.flatnonzero(sizes[query_keys])
    starts = (np.cumsum(sizes) - sizes)[query_keys[indices]]
    sizes = sizes[query_keys[indices]]
    return (
        np.repeat(indices, sizes),
        values[np.argsort(keys, kind="stable")][concat_ranges(starts, sizes)],
    )


def _vocabulary_indices(terms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's index in the vocabulary, or -1 if it is missing."""
    return pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()


def _split_into_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lowercase words and return them with their parent token indices."""
    lowercased = pc.utf8_lower(tokens)
    is_word = np.asarray(pc.utf8_is_alpha(lowercased))
    split_tokens = pc.split_pattern_regex(
        lowercased.filter(~is_word), WORD_SEPARATOR_PATTERN
    )
    parent_indices = np.flatnonzero(~is_word)[
        split_tokens.value_parent_indices().to_numpy()
    ]
    words = pa.concat_arrays([lowercased.filter(is_word), split_tokens.flatten()])
    return words, np.concatenate([np.flatnonzero(is_word), parent_indices])


def _expand_to_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty words and all their stems, with their parent word indices."""
    lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(lengths > 0)]
    parent_indices = [np.flatnonzero(lengths)]
    for length in STEM_LENGTHS:
        parent_indices.append(np.flatnonzero(lengths >= length))
        terms.append(
            pc.utf8_replace_slice(
                words.take(parent_indices[-1]), length, END_SENTINEL, STEM_MARK
            )
        )
    return pa.concat_arrays(terms), np.concatenate(parent_indices)
