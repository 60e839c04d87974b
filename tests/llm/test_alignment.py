import hashlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from encore.llm.alignment import align_documents, alignment_report
from encore.llm.byte_level import byte_of_character
from encore.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_path
from tests.llm.rows import document_rows, document_table
from tests.llm.test_tokens import ODD_TEXTS

# Made up for the test: a text that the second tokenizer doesn't give back, and control strings.
TEXTS = [*ODD_TEXTS, "a ▁ b", " lead", "tail ", "\n\nx", "<s>hi</s> <0x41> <unk>", "東京 " * 300 + "x", "née à " * 500]


def rows():
    return document_rows() + [(1000 + i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (None, None)]


def plainly_aligned(rows):
    """Groups and links by walking both token lists of each text."""
    first = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    of = byte_of_character()
    for doc_id, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            yield doc_id, [], [], "", 0, []
            continue
        spans = []
        for tokens in (a_bytes, b_bytes):
            at, found = 0, []
            for token in tokens:
                found.append((at, at := at + len(token)))
            spans.append(found)
        ends = [0, *sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})]
        groups = [([], []) for _ in ends[1:]]
        for kind, ids in enumerate((a, b)):
            for i, (_, end) in zip(ids, spans[kind]):
                groups[bisect_left(ends, end) - 1][kind].append(i)
        links, j = [], 0
        for i, (s, e) in zip(a, spans[0]):
            while spans[1][j][1] <= s:
                j += 1
            k = j
            while k < len(b) and spans[1][k][0] < e:
                links.append((i, b[k]))
                k += 1
        yield doc_id, a, b, ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups), len(groups), links


@pytest.mark.parametrize("range_bytes", [40, 700, 1 << 16])
def test_alignment_equals_a_plain_walk(spark, range_bytes):
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = align_documents(document_table(spark, rows()), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL), range_bytes)
    got = sorted(((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, {(x.a, x.b): x.n for x in r.links}) for r in got.collect()), key=order)
    wanted = sorted(((i, len(a), len(b), n, text, Counter(links))
                     for i, a, b, text, n, links in plainly_aligned(rows())), key=order)
    assert got == wanted


def test_report_counts_links_over_the_corpus(spark):
    plain = list(plainly_aligned(rows()))
    counts = Counter(pair for *_, links in plain for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    wanted = [(i, len(a), len(b), n, len(links), sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(text.encode()).hexdigest() if a else "") for i, a, b, text, n, links in plain]
    report = lambda r: alignment_report(document_table(spark, r), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    assert sorted(map(tuple, report(rows()).collect()), key=str) == sorted(wanted, key=str)
    assert report([]).count() == 0
