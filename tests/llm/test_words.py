"""Words of whole text columns are hashed in bounded memory, whatever blocks the text is cut into."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerlake.llm import arrow_text, decontaminate


def test_a_megabyte_of_words_is_hashed_in_bounded_memory():
    data, bounds = arrow_text.text_buffer(pa.array(["alpha beta gamma " * 60_000]))
    tracemalloc.start()
    decontaminate.word_hasher()(data, bounds)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24 << 20


def test_a_word_has_one_hash_in_whatever_block_it_stands():
    long = "x" * (arrow_text._BLOCK + 5)
    words = decontaminate.word_hasher()(*arrow_text.text_buffer(pa.array(["alpha " * 50_000 + long, long + " alpha"])))
    assert len(np.unique(words.hashes[:50_000])) == 1
    assert words.hashes[50_000] == words.hashes[50_001] != words.hashes[0] == words.hashes[50_002]
