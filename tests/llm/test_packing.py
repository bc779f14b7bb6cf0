import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.byte_bpe import read_spec
from starmart.llm.cutting_stock import inverse_of, pack_histogram
from starmart.llm.packing import pack_documents


def test_every_piece_is_in_one_bin_and_few_bins_are_used():
    rng = np.random.default_rng(5)
    for n, slack in ((0, 0), (1, 1), (300, 2), (20_000, 2)):
        sizes, counts = np.unique(np.minimum(rng.geometric(0.03, n), 128), return_counts=True)
        bins = pack_histogram(sizes, counts, 128)
        assert (sum((times * held for times, held in bins), np.zeros(len(sizes), int)) == counts).all()
        assert all((held * sizes).sum() <= 128 for _, held in bins)
        assert sum(times for times, _ in bins) <= 1.02 * (sizes * counts).sum() / 128 + slack


def test_patterns_are_found_that_filling_from_the_largest_misses():
    """Six of each size fit exactly in six bins, but only as one of each."""
    sizes, counts = np.array([20, 34, 46]), np.array([6, 6, 6])
    assert sum(times for times, _ in pack_histogram(sizes, counts, 100)) == 6
    sizes, counts = np.array([26, 27, 33, 40, 41]), np.array([300, 300, 300, 300, 300])
    assert sum(times for times, _ in pack_histogram(sizes, counts, 100)) <= 540
    matrix = np.random.default_rng(2).integers(0, 4, (40, 40)) + np.eye(40, dtype=int)
    assert np.allclose(inverse_of(matrix) @ matrix, np.eye(40))


def test_tokens_are_packed_without_gaps(odd_documents, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    placed = pack_documents(odd_documents.dropDuplicates(["doc_id"]), read_spec(path), capacity=512, with_ids=True).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in placed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append((row["start"], row["ids"], row["ids_crc32"], row["doc_tokens"]))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 512
    for row in odd_documents.collect():
        expected = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        pieces = sorted(documents[row["doc_id"]])
        assert [i for _, ids, _, _ in pieces for i in ids] == expected
        assert all(crc == zlib.crc32(np.array(ids, "<u4").tobytes()) and n == len(expected) for _, ids, crc, n in pieces)
    assert pack_documents(no_documents, read_spec(path)).count() == 0
    assert pack_documents(odd_documents, read_spec(path)).where("doc_id = 11").count() == 2
