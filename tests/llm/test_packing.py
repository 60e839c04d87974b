import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm.byte_level import ByteLevelEncoder
from encore.llm.jobs import BYTE_TOKENIZER, tokenizer_path
from encore.llm.packing import best_configurations, pack_documents, packing_report, plan_layout
from tests.llm.rows import document_rows, document_table
from tests.llm.test_tokens import ODD_TEXTS


def rows():
    return document_rows() + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (None, None), (5, "again")]


def test_encoder_equals_the_library(monkeypatch):
    library = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    library.encode_special_tokens = True
    with open(tokenizer_path(BYTE_TOKENIZER), encoding="utf-8") as file:
        encoder = ByteLevelEncoder(file.read())
    texts = [t or "" for _, t in rows()] + ["a \n\n\n b\t\tc   ", "x  　y\xa0\xa0z", "end  ", "it's 12ab'll"]
    wanted = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [encoder.encode(t).tolist() for t in texts] == wanted
    monkeypatch.setattr("encore.llm.byte_level.blocks.__defaults__", (60,))
    assert [encoder.encode(t).tolist() for t in texts] == wanted


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark, capacity):
    library = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    library.encode_special_tokens = True
    wanted = []
    for doc_id, text in rows():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        wanted += [(doc_id, p, a, ids[a:b]) for p, (a, b) in enumerate(zip([0, *stops], stops))]
    got = pack_documents(document_table(spark, rows()), tokenizer_path(BYTE_TOKENIZER), capacity).collect()
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist())) for r in got)
    at = {}
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == at.get(row.sequence_id, 0)
        at[row.sequence_id] = row.offset + len(row.ids) // 4
    assert max(at.values()) <= capacity
    assert len(at) <= 1.02 * sum(len(r[3]) for r in wanted) / capacity + 2


def test_report(spark):
    got = packing_report(document_table(spark, [(1, ""), (2, None)]), tokenizer_path(BYTE_TOKENIZER)).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.offset) for r in got) == [
        (1, 0, 0, 1, zlib.crc32(b"\2\0\0\0"), got[0].offset if got[0].doc_id == 1 else got[1].offset),
        (2, 0, 0, 1, zlib.crc32(b"\2\0\0\0"), got[0].offset if got[0].doc_id == 2 else got[1].offset)]
    assert len({r.sequence_id for r in got}) == 1 and {r.offset for r in got} == {0, 1}
    assert packing_report(document_table(spark, []), tokenizer_path(BYTE_TOKENIZER)).count() == 0


def test_configurations_reach_a_known_optimum():
    # Sequences of 10: one each of 5, 3 and 2 fill it exactly.
    chosen, used = best_configurations(np.array([5, 3, 2]), np.array([30.0, 30.0, 30.0]), 10)
    assert used.sum() == pytest.approx(30) and (chosen @ np.array([5, 3, 2]) <= 10).all()
    assert used @ chosen == pytest.approx([30, 30, 30])


@pytest.mark.parametrize("low, high, slack", [(230, 520, 1.03), (300, 700, 1.01), (1, 1024, 1.01), (700, 900, 1.0)])
def test_plans_use_few_sequences(low, high, slack):
    """Plans come close to the fewest possible: total length, or one for each document over half the capacity."""
    lengths = np.random.default_rng(1).integers(low, high, 20000)
    counts = np.bincount(lengths, minlength=1025)
    layout = plan_layout(counts)
    least = max(lengths.sum() / 1024, (lengths > 512).sum())
    assert least <= layout.n_sequences <= slack * least + 2
    own = np.repeat(np.arange(1025), counts)
    sequence, offset = layout.find(own, np.concatenate([np.arange(n) for n in counts]))
    order = np.lexsort((offset, sequence))
    sequence, offset, own = sequence[order], offset[order], own[order]
    first = np.concatenate(([True], sequence[1:] != sequence[:-1]))
    assert (offset == np.where(first, 0, np.concatenate(([0], (offset + own)[:-1])))).all() and (offset + own).max() <= 1024
