"""Find licence statements in documents.

One Aho-Corasick automaton finds licence names, notice phrases and identifier
tags.  The expression after a tag (``MIT OR GPL-2.0-only WITH ...``) is parsed by a
shunting-yard parser and evaluated against a set of acceptable licences.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text_udf import text_function
from encore.llm.words import character_spans, phrase_key, split_words, word_ends

# Licence names: phrase and label.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further names and sentences of licence notices: phrase and label.
NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "apache software license": "apache",
    "licensed under apache": "apache",
    "licensed under the apache": "apache",
    "subject to the terms of the mozilla public": "mpl",
    "mpl 2 0": "mpl",
    "all rights reserved": "proprietary",
}
# Licence families that an identifier after a tag may name; other names begin with LicenseRef.
FAMILIES = frozenset("""
0bsd afl agpl apache apsl artistic blueoak bsd bsl bzip2 cc-by cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd cc-by-sa cc0 cddl cecill
cpl ecl epl eupl ftl gfdl gpl hpnd icu ijg intel ipl isc lgpl libpng linux-openib lppl mit mpl ms-pl ms-rl mulanpsl ncsa ofl
openssl osl php postgresql psf python qpl ruby sspl unicode unicode-dfs unlicense upl vim w3c wtfpl x11 zlib zpl
""".split())
# Says only that a text is protected, which licence notices do too.
RESERVED = "proprietary"
TAG = "spdx license identifier"
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "cc-by", "cc0", "unlicense", "zlib"})

# How surely one finding of a kind states the document's licence.
_WEIGHT = {"tag": 0.95, "name": 0.7, "notice": 0.6}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
# Identifiers end in a letter, digit or plus, so closing marks of comments and sentences stay outside.
_STEP = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)")
_EXCEPTION = re.compile(r"exception|syscall-note", re.IGNORECASE)
_EXPRESSION = re.compile(r"[\s:]*([A-Za-z0-9.+() \t-]*)")

_FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
          "labels array<string>, expressions array<string>, permissive boolean, score double")


def family(identifier: str) -> str:
    """The licence family of an identifier: ``Apache-2.0`` is ``apache``, ``CC-BY-SA-4.0`` is ``cc-by-sa``."""
    return re.split(r"-v?\d", identifier.lower())[0].rstrip("+")


def is_operand(token: str, after: str | None) -> bool:
    """Whether a token names a licence, or an exception if it stands after ``WITH``.

    ``NONE`` and ``NOASSERTION`` state no licence, and ordinary words are none.
    """
    if after == "with":
        return bool(_EXCEPTION.search(token))
    return family(token) in FAMILIES or token.lower().startswith("licenseref-")


def to_postfix(expression: str) -> list[str] | None:
    """Shunting-yard: operands and operators in postfix order; None if malformed."""
    output, stack, want_operand = [], [], True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if word in _PRECEDENCE:
            if want_operand:
                return None
            while stack and stack[-1] != "(" and _PRECEDENCE[stack[-1]] >= _PRECEDENCE[word]:
                output.append(stack.pop())
            stack.append(word)
            want_operand = True
        elif token == ")":
            if want_operand or "(" not in stack:
                return None
            while stack[-1] != "(":
                output.append(stack.pop())
            stack.pop()
        elif not want_operand:
            return None
        elif token == "(":
            stack.append(token)
        else:
            output.append(token)
            want_operand = False
    if want_operand or "(" in stack:
        return None
    return output + stack[::-1]


def leading_expression(text: str) -> str:
    """The longest well-formed expression that ``text`` begins with; empty if there is none."""
    at, end, depth, want_operand, before = 0, 0, 0, True, None
    while step := _STEP.match(text, at):
        token, at = step[1], step.end()
        operator = token.lower() in _PRECEDENCE
        if want_operand == (operator or token == ")"):
            break
        if not operator and token not in "()" and not is_operand(token, before):
            break
        depth += (token == "(") - (token == ")")
        if depth < 0:
            break
        want_operand, before = operator or token == "(", token.lower()
        if not want_operand and not depth:
            end = at
    return text[:end]


def evaluate(postfix: list[str], accepted: frozenset[str] = PERMISSIVE) -> tuple[bool, set[str]]:
    """Whether the accepted licences satisfy the expression, and the licence families it names.

    ``OR`` needs one side, ``AND`` both; an exception after ``WITH`` only widens
    its licence and names no family.
    """
    stack: list[tuple[bool, set[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((family(token) in accepted, {family(token)}))
            continue
        (right, right_names), (left, left_names) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, left_names))
        else:
            stack.append((left or right if token == "or" else left and right, left_names | right_names))
    return stack[0]


def _scanner():
    automaton = ahocorasick.Automaton()
    phrases = [(p, "name", label) for p, label in NAMES.items()]
    phrases += [(p, "notice", label) for p, label in NOTICES.items()] + [(TAG, "tag", None)]
    for phrase, kind, label in phrases:
        words = phrase.encode().split()
        automaton.add_word(phrase_key(words), (len(words), kind, label))
    automaton.make_automaton()

    def scan(text):
        words = split_words(text)
        key = phrase_key(words)
        hits = list(automaton.iter(key)) if words else []
        if not hits:
            return len(words), 0, None, None, [], [], [], None, 0.0
        last = np.searchsorted(word_ends(key), [end for end, _ in hits]) - 1
        base, labels, expressions, verdicts, doubt, reserved = [], set(), [], [], 1.0, False
        base_labels = set()
        for position, (_, (size, kind, label)) in zip(last.tolist(), hits):
            if kind == "tag":
                tail = _EXPRESSION.match(text, int(character_spans(text)[1][position]))[1]
                tail = leading_expression(tail)
                postfix = to_postfix(tail)
                if postfix is None:
                    continue
                verdict, names = evaluate(postfix)
                expressions.append(tail)
                verdicts.append(verdict)
                labels |= names
            elif label == RESERVED:
                reserved = True
                continue
            else:
                labels.add(label)
                if kind == "name":
                    base.append(position - size + 1)
                    base_labels.add(label)
            doubt *= 1 - _WEIGHT[kind]
        if reserved and not labels:
            labels, doubt = {RESERVED}, 1 - _WEIGHT["notice"]
        return (len(words), len(base), min(base, default=None), max(base, default=None), sorted(base_labels),
                sorted(labels), expressions, all(verdicts) if verdicts else None, 1 - doubt)

    return scan


def find_licenses(docs: DataFrame, text_col: str = "text", out_col: str = "license") -> DataFrame:
    """``docs`` with a struct column ``out_col`` (replacing one of that name).

    ``n_base`` counts the places of licence names, overlapping ones included;
    ``first_word`` and ``last_word`` are the smallest and largest word positions where one
    starts (null if none).  ``labels`` adds notices and tag expressions to
    ``base_labels``.  ``permissive`` says whether every tag expression can be met
    with permissive licences (null without a well-formed tag).  ``proprietary``, from reserved rights, is a
    label only where no licence is found.  ``score`` grows from 0 to 1
    with the evidence.  A null or empty text has no words and no findings.
    """
    return docs.withColumn(out_col, text_function(_scanner, _FOUND)(F.col(text_col)))


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document with its licence names, labels and score."""
    found = F.col("license")
    return find_licenses(docs.select("doc_id", "text")).select(
        "doc_id", *(found[c].alias(c) for c in ("n_words", "n_base", "first_word", "last_word")),
        F.array_join(found["base_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"),
        found["score"].alias("score"), found["permissive"].alias("permissive"))
