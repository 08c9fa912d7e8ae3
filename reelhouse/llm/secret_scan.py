"""Credentials in texts: pattern candidates, sifted by a random forest."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}+")
NEIGHBOURHOOD = 40
TREES, DEPTH = 30, 8
# Words that stand beside credentials, and words that stand beside other long strings.
TELLING = "token secret password passwd pwd apikey api_key key auth bearer credential credentials private access aws".split()
HARMLESS = "sha sha1 sha256 md5 commit checksum digest hash uuid guid etag revision build version example sample placeholder isbn base64 image font".split()
DICTIONARY = (
    "the and for you your with this that from have not are was can will all one has more new out use file files image images page "
    "index test example sample data user users admin config static assets content upload download version release build default "
    "change here insert value name order report final draft summer winter photo video article blog post news home product"
).split()
# Words and names that no dictionary of common words covers, in several languages.
LONG_WORDS = (
    "internationalization responsibilities characteristics misunderstandings telecommunications incomprehensible straightforwardness "
    "electromagnetic disproportionately counterproductive geschwindigkeit verantwortung bundesregierung wissenschaftlich "
    "krankenversicherung zusammenarbeit desarrollo responsabilidad administraciones extraordinariamente caracteristicas "
    "anticonstitutionnellement developpement gouvernement particulierement precipitevolissimevolmente amministrazione "
    "ontwikkeling verantwoordelijkheid rekenkundige washington massachusetts philadelphia liechtenstein"
).split()
# Letter pairs that fill most of a written word but few places of a random string.
PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch "
    "ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee em ad ol rt po we "
    "na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke ui fr oo av ag if".split()
)
# What issuers put first in their access ids and tokens.
ISSUED = re.compile(r"(?:^|=)(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[sr]k[-_])")
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))


def _kind(char: str) -> int:
    return 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3


def features(text: str, start: int, end: int) -> list[float]:
    """Length, character transitions, likeness to words, path signs, prefix and neighbouring words of a candidate."""
    found = text[start:end]
    lower = found.lower()
    kinds = [_kind(c) for c in found]
    changes = np.zeros((4, 4))
    np.add.at(changes, (kinds[:-1], kinds[1:]), 1 / (len(kinds) - 1))
    around = f"{text[max(0, start - NEIGHBOURHOOD) : start]} {text[end : end + NEIGHBOURHOOD // 2]}".lower()
    # Names such as db_password count as a whole and by their parts.
    near = {*re.findall(r"[a-z0-9_]+", around), *re.findall(r"[a-z0-9]+", around)}
    return [
        float(len(found)), *changes.ravel(), len(set(found)) / len(found),
        sum(map(len, WORDS.findall(lower))) / len(found), sum(a + b in PAIRS for a, b in pairwise(lower)) / (len(found) - 1),
        float(bool(ISSUED.search(found))),
        float(found.count("/") + found.count(".")), float(found.count("-")),
        float("://" in text[max(0, start - 12) : start + 12]),
        float(len(near & set(TELLING))), float(len(near & set(HARMLESS))), float(text[max(0, start - 3) : start].strip(" \"'")[-1:] in ("=", ":")),
    ]


class Forest:
    """Trees of single-feature splits, each grown on a bootstrap sample with random features per split."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int = 3):
        self.rng = np.random.default_rng(seed)
        self.trees = []
        for _ in range(TREES):
            rows = self.rng.integers(0, len(x), len(x))
            self.trees.append(self._grow(x[rows], y[rows], DEPTH))

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int):
        share = float(y.mean())
        if not depth or share in (0.0, 1.0) or len(y) < 8:
            return share
        best = (share * (1 - share) * len(y), None, None)
        for f in self.rng.choice(x.shape[1], 6, replace=False):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 12))):
                left = x[:, f] <= cut
                if left.any() and not left.all():
                    impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (y[left], y[~left]))
                    if impurity < best[0] - 1e-9:
                        best = (impurity, int(f), float(cut))
        if best[1] is None:
            return share
        left = x[:, best[1]] <= best[2]
        return best[1], best[2], self._grow(x[left], y[left], depth - 1), self._grow(x[~left], y[~left], depth - 1)

    def score(self, row: list[float]) -> float:
        """Share of secrets in the leaves that a candidate reaches, averaged over the trees."""
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / len(self.trees)


def labelled_findings(count: int = 3000, seed: int = 11) -> list[tuple[str, int]]:
    """Made-up lines with one candidate each; 1 marks a credential. No value is real."""
    rng = random.Random(seed)

    def draw(alphabet: str, n: int) -> str:
        return "".join(rng.choices(alphabet, k=n))

    def written() -> str:
        """Words, names, paths and rulers, as texts join them."""
        words = rng.choices(DICTIONARY + LONG_WORDS, k=rng.choice((2, 3, 5, 8, 60)))
        joined = rng.choice((
            rng.choice("/-_.=").join(words), "".join(w.capitalize() for w in words), "_".join(words).upper(), "".join(words),
            "www." + ".".join(words[:2]) + ".com/" + "/".join(words), rng.choice(LONG_WORDS), rng.choice(LONG_WORDS).upper(),
            rng.choice("-=._/+") * rng.choice((20, 40, 80, 700)), rng.choice(("-=", "=-", "._", "xX", "ha", "AAA")) * rng.randint(10, 40),
        ))
        return joined.ljust(16, joined[-1]) + rng.choice(("", "", "", ".", str(rng.randint(0, 2030))))

    hexes, letters = "0123456789abcdef", string.ascii_letters + string.digits
    url_safe = letters + "-_"
    lines = []
    for _ in range(count):
        prose = " ".join(rng.choices(DICTIONARY, k=rng.randint(0, 5)))
        if rng.random() < 0.5:
            value = rng.choice((draw(hexes, rng.choice((32, 40, 64))), draw(letters, rng.randint(20, 64)),
                                "AKIA" + draw(string.ascii_uppercase + "234567", 16), "AKIA" + draw(string.ascii_uppercase, 16),
                                draw(letters + "+/", 40), draw(string.ascii_letters, rng.randint(20, 64)), draw(letters + "+/", rng.randint(500, 3000)),
                                ".".join(("eyJ" + draw(url_safe, rng.randint(17, 60)), "eyJ" + draw(url_safe, rng.randint(60, 2000)),
                                          draw(url_safe, rng.choice((43, 86, 342)))))))
            if value.startswith(("AKIA", "eyJ")) and rng.random() < 0.5:
                # Their form tells them even where no word does.
                lines.append((f"{prose}{rng.choice((' ', ' id = ', ': ', '=', ' ' + chr(34)))}{value} {rng.choice(DICTIONARY)}", 1))
                continue
            lines.append((f"{prose} {rng.choice(TELLING)}{rng.choice((' = ', '=', ': ', ' '))}{rng.choice(('', chr(34)))}{value}", 1))
        else:
            words = rng.choices(DICTIONARY, k=5)
            value = rng.choice((draw(hexes, rng.choice((32, 40, 64))), "-".join(draw(hexes, n) for n in (8, 4, 4, 4, 12)),
                                "/".join(words) + str(rng.randint(0, 99)), "-".join(words) + str(rng.randint(0, 2030)), draw(string.digits, 16),
                                written(), written(), written(), written()))
            if rng.random() < 0.08:
                lines.append((f"{prose} data:{rng.choice(('image/png', 'font/woff'))};base64,{draw(letters + '+/', rng.randint(100, 3000))}", 0))
                continue
            hint = rng.choice(HARMLESS) if set(value) <= set(hexes + "-") else rng.choice((*HARMLESS, *TELLING, "", "see"))
            lines.append((f"{prose} {hint}{rng.choice((' ', ': ', ' = '))}{value}", 0))
    return lines


@cache
def forest() -> Forest:
    """The forest trained on the labelled findings."""
    rows = [(features(line, *m.span()), label) for line, label in labelled_findings() if (m := CANDIDATE.search(line))]
    return Forest(np.array([r for r, _ in rows]), np.array([y for _, y in rows], float))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.6) -> DataFrame:
    """One row per finding: `id`, `start` (characters from 0), `length`, `score`, and a `digest` in place of the secret.

    Candidates are all strings of 16 or more key characters. Those that the
    forest scores below `threshold` are left out. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest())

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"start": m.start(), "length": len(m[0]), "score": score}
                 for m in CANDIDATE.finditer(text or "") if (score := shared.value.score(features(text, *m.span()))) >= threshold]
                for text in texts
            ])

    scanned = F.pandas_udf(found, "array<struct<start: long, length: long, score: double>>")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"), F.explode(scanned(F.col(text_col))).alias("_f")).select(
        "id", "_f.*", F.sha2(F.expr("substring(_text, int(_f.start) + 1, int(_f.length))"), 256).alias("digest")
    )
