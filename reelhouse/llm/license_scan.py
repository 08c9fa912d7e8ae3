"""Licence notices and identifier tags, found with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases of licence notices and the label of each.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "dedicated to the public domain": "public-domain",
}
TAG = "spdx license identifier"
# First parts of licence identifiers and the label of each.
IDENTIFIERS = {"gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "mpl": "mpl",
               "bsd": "bsd", "isc": "isc", "unlicense": "public-domain", "cc0": "public-domain", "cc-by": "cc-by"}
# Identifiers of licences that allow any use with no more than a notice.
PERMISSIVE = frozenset(
    "0bsd afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0 apache apache-1.0 apache-1.1 apache-2.0 blueoak-1.0.0 bsd bsd-1-clause "
    "bsd-2-clause bsd-2-clause-patent bsd-2-clause-views bsd-3-clause bsd-3-clause-attribution bsd-3-clause-clear bsd-3-clause-lbnl "
    "bsd-4-clause bsd-4-clause-uc bsd-source-code bsl-1.0 cc-by cc-by-1.0 cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0 cc0 cc0-1.0 "
    "cc-pddc cecill-b curl ecl-2.0 fsfap ftl hpnd icu ijg isc libpng libpng-2.0 libtiff mit mit-0 mit-cmu mit-modern-variant "
    "mulanpsl-2.0 ncsa odc-by-1.0 openssl pddl-1.0 php-3.0 php-3.01 postgresql psf-2.0 python-2.0 python-2.0.1 "
    "unicode-3.0 unicode-dfs-2015 unicode-dfs-2016 unlicense upl-1.0 w3c wtfpl x11 zlib zlib-acknowledgement zpl-2.0 zpl-2.1".split()
)
# First parts of identifiers whose licences restrict use or bind derived works.
NO_PLAIN_CC_BY = ("cc-by-nc", "cc-by-nd", "cc-by-sa")
RESTRICTED = (*NO_PLAIN_CC_BY, *(
    "agpl apsl busl cddl cecill-1 cecill-2 cecill-c cpal cpl elastic epl eupl gfdl gpl ipl lgpl mpl ms-rl npl odbl osl polyform qpl rpl "
    "sspl".split()
))
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

NOT_WORD = bytes(b if b >= 128 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))
TAG_LINE = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKEN = re.compile(r"[()]|(?:documentref-[a-z0-9.-]+:)?[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?")


def _begins(identifier: str, part: str) -> bool:
    return identifier == part or identifier.startswith(f"{part}-")


def identifier_label(identifier: str) -> str:
    """The label of an identifier such as `gpl-2.0-or-later`; the identifier itself if it has no other."""
    if any(_begins(identifier, part) for part in NO_PLAIN_CC_BY):
        return identifier
    known = [k for k in IDENTIFIERS if _begins(identifier, k)]
    return IDENTIFIERS[max(known, key=len)] if known else identifier


def is_allowed(identifier: str, allowed: frozenset[str] = PERMISSIVE) -> bool | None:
    """Whether a licence is among the allowed ones; None if its identifier is unknown."""
    if identifier in allowed:
        return True
    return False if identifier in PERMISSIVE or any(identifier.startswith(part) for part in RESTRICTED) else None


def both(left: bool | None, right: bool | None) -> bool | None:
    """`and` where None is unknown."""
    return False if left is False or right is False else None if left is None or right is None else True


def either(left: bool | None, right: bool | None) -> bool | None:
    """`or` where None is unknown."""
    return True if left or right else None if left is None or right is None else False


def evaluate(expression: str, allowed: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool | None]:
    """Labels in a licence expression, and whether the allowed identifiers satisfy it.

    The answer is None where it depends on an unknown identifier.
    `with` binds closest and keeps its licence's answer, then `and`, then `or`. Reading
    stops where the text no longer continues an expression. One that ends early or has
    an open bracket is satisfied by nothing.
    """
    labels: set[str] = set()
    values: list[bool | None] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else both(left, right) if operator == "and" else either(left, right))

    operand = True
    for token in TOKEN.findall(expression.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in PRECEDENCE and token != ")":
            identifier = token.rstrip("+")
            if not (waiting and waiting[-1] == "with"):
                labels.add(identifier_label(identifier))
            values.append(is_allowed(identifier, allowed))
            operand = False
        elif not operand and token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return labels, False
    while waiting:
        apply()
    return labels, values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG: ""}).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """Words, places of base phrases, first and last place, labels, score and permission of one text."""
    raw = (text or "").encode("utf-8", "replace").lower()
    words = raw.translate(NOT_WORD).split()
    # One character per byte; blanks on both sides keep phrases to whole words.
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, tagged, at, seen = [], set(), set(), False, 0, 0
    for end, (phrase, label) in automaton.iter(line):
        if phrase in BASE_PHRASES:
            begin = end - len(phrase) - 1
            # Matches come by their end, so a start can lie before the last one.
            seen += line.count(" ", at, begin) if begin >= at else -line.count(" ", begin, at)
            at = begin
            starts.append(seen)
            base.add(label)
        tagged |= phrase == TAG
        labels |= {label} - {""}
    answers = []
    if tagged:
        for match in TAG_LINE.finditer(raw):
            named, satisfied = evaluate(match[1].decode("latin-1"))
            labels |= named
            answers.append(satisfied)
    permitted = reduce(both, answers) if answers else None
    score = 1.0 if answers else 0.9 if starts else 0.7 if labels else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, permitted)


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, permissive boolean")


def _scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    automaton, names = _automaton(), [c.split()[0] for c in RESULT.split(", ")]
    for texts in batches:
        frame = pd.DataFrame([scan(t, automaton) for t in texts], columns=names)
        yield frame.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence notices; a null text counts as empty.

    `score` is 1 for an identifier tag, 0.9 for a common notice, 0.7 for another and 0 for
    none. `permissive` says whether permissive licences satisfy all tags; null without one
    and where that depends on an unknown identifier.
    """
    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(_scanned, RESULT)(F.col(text_col)).alias("_found")).select("id", "_found.*")
