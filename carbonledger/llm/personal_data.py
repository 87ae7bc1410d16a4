"""Finds personal data in texts.

Strict patterns find the usual kinds for certain.  Looser candidates (spelt-out addresses,
numbers without a leading plus, account numbers, names) are judged by weak labelers: a
pattern, a gazetteer and a context labeler vote or abstain.  Expectation-maximisation
estimates how reliable each labeler is from how they agree, and a span classifier is
trained on the resulting probabilities.  It decides which candidates are reported.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.common import table
from carbonledger.session import stored

KINDS = ("email", "ip", "card", "phone", "account", "name")
_BEFORE_AT = string.ascii_letters + string.digits + "._%+-"
_AFTER_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Candidates: what might be personal data, and is it only in the right company.
_SPELT_EMAIL = re.compile(
    r"[A-Za-z0-9_.%+-]{2,64} ?[\[(]? ?(?:at|AT) ?[\])]? ?[A-Za-z0-9-]{2,63}(?: ?[\[(]? ?(?:dot|DOT) ?[\])]? ?[A-Za-z]{2,12}){1,3}\b")
_NUMBER = re.compile(r"(?<![\w+.-])\(?[0-9][0-9 ()./-]{6,18}[0-9](?![\w.-])")
_ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
# Looks ahead, so that in "Frau Anna Lang" the name is found too; letters of any alphabet, and ``istitle`` tells their case.
_NAME = re.compile(r"\b(?=([^\W\d_a-z][^\W\d_A-Z]{1,20} (?:[^\W\d_a-z]\. )?[^\W\d_a-z][^\W\d_A-Z]{1,20}\b))")

# Gazetteers: frequent given names, and endings of mail domains.
GIVEN_NAMES = frozenset("""
Anna Carlos Carmen Charles Claire Daniel David Elena Emma Hans Jean James Jennifer John Jose Juan Julia Karl
Laura Linda Lucas Luis Maria Marie Mary Michael Michel Miguel Paul Peter Pierre Robert Sarah Sofia Sophie
Stefan Susan Thomas William Wolfgang""".split())
MAIL_ENDINGS = frozenset("com org net edu gov io de fr es uk eu info".split())
# Words shortly before a span that speak for each kind.
CONTEXT = {
    "email": re.compile(r"(?i)\b(e-?mail|mail|contact|write to|reach)\b"),
    "phone": re.compile(r"(?i)\b(tel|telephone|phone|call|mobile|cell|fax|telefon|tel[eé]fono)\b"),
    "account": re.compile(r"(?i)\b(iban|account|konto|compte|cuenta)\b"),
    "name": re.compile(r"(?i)\b(name is|named|name:|mr\.?|mrs\.?|ms\.?|dr\.?|dear|herr|frau|monsieur|madame|se[nñ]ora?)\s*$"),
}
_CONTEXT_CHARS = 30
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,votes:string,shape:array<double>>>"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def _card(text: str) -> bool:
    return 12 <= len(digits := _digits(text)) <= 19 and _luhn(digits)


_STRICT: dict[str, tuple[re.Pattern[str], Callable[[str], bool]]] = {
    "ip": (_IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in s.split("."))),
    "card": (_CARD, _card),
    "phone": (_PHONE, lambda s: 9 <= len(_digits(s)) <= 15),
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each mail address, looked for around every @ so that long words take no longer than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_BEFORE_AT))
        rest = _AFTER_AT.match(text, at) if start < at else None
        if rest:
            yield start, rest.end()
        free = rest.end() if rest else at + 1
        at = text.find("@", free)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of what the strict patterns find, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for kind, (pattern, holds) in _STRICT.items():
            found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return sorted(found)


def _mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _without_accents(word: str) -> str:
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))


def _vote(kind: str, span: str) -> tuple[str, str]:
    """Votes of the pattern labeler and of the gazetteer labeler: + for, - against, 0 abstains."""
    if kind == "email":
        ending = re.split(r"[^A-Za-z]+", span.rstrip(")] "))[-1].lower()
        return "+" if re.search(r"[\[(]", span) else "0", "+" if ending in MAIL_ENDINGS else "-"
    if kind == "phone":
        parts = re.findall(r"[0-9]+", span)
        count = sum(map(len, parts))
        return "+" if 9 <= count <= 12 and len(parts) > 2 else "-" if not 7 <= count <= 15 else "0", "0"
    if kind == "account":
        return "+" if _mod97(span) else "-", "0"
    return "0", "+" if _without_accents(span.split()[0]) in GIVEN_NAMES else "-"


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[dict]:
    """Candidates that no certain span overlaps, with the labelers' votes and what the classifier looks at."""
    found = []
    patterns = []
    if " at" in text or " AT" in text or "(at" in text or "[at" in text:
        if "dot" in text or "DOT" in text:
            patterns.append(("email", _SPELT_EMAIL))
    if _DIGIT.search(text):
        patterns += [("account", _ACCOUNT), ("phone", _NUMBER)]
    patterns.append(("name", _NAME))
    for kind, pattern in patterns:
        for m in pattern.finditer(text):
            start, end = m.span(pattern.groups)
            span = text[start:end]
            if kind == "name" and not span.istitle():
                continue
            near = CONTEXT[kind].search(text, max(0, start - _CONTEXT_CHARS), start) is not None
            votes = "".join(_vote(kind, span)) + ("+" if near else "-")
            if "+" in votes:
                length = end - start
                shape = [float(kind == k) for k in ("email", "phone", "account", "name")]
                shape += [float(v == "+") for v in votes] + [length / 32, len(_digits(span)) / length, span.count(" ") / 4]
                found.append((start, KINDS.index(kind), end, votes, shape))
    found.sort()
    out, free, k = [], 0, 0
    for start, kind, end, votes, shape in found:
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        if start >= free and not any(t[0] < end and t[2] > start for t in taken[k:k + 4]):
            out.append({"kind": KINDS[kind], "start": start, "end": end, "votes": votes, "shape": shape})
            free = end
    return out


def find_spans(text: Column | str) -> Column:
    """Array of spans: certain ones have null ``votes``, candidates the votes of their labelers."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("votes", pa.string()), ("shape", pa.list_(pa.float64()))]))

    @F.arrow_udf(SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            content = value.as_py() or ""
            certain = certain_spans(content)
            rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in certain]
                        + candidate_spans(content, certain))
        return pa.array(rows, kind)

    return find(F.col(text) if isinstance(text, str) else text)


def reliabilities(votes: dict[tuple[str, str], int], rounds: int = 50) -> dict[tuple[str, str], float]:
    """Probability that a candidate is personal data, for each (kind, votes) pattern.

    ``votes`` counts the candidates of each pattern.  Expectation-maximisation alternates between
    these probabilities and each labeler's rates of voting for and against within both
    classes.  It starts from the majority of votes; one imagined candidate per class and vote keeps rates off 0 and 1.
    """
    patterns = list(votes)
    count = np.array([votes[p] for p in patterns], float)
    cast = np.array([["+-0".index(v) for v in p[1]] for p in patterns])
    p = np.array([0.5 + 0.4 * np.sign(v.count("+") - v.count("-") + 0.1) for _, v in patterns])
    kinds = np.array([k for k, _ in patterns])
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for kind in np.unique(kinds):
            own = kinds == kind
            yes, no = (count * p)[own], (count * (1 - p))[own]
            odds[own] = np.log((yes.sum() + 1) / (no.sum() + 1))
            for labeler in range(cast.shape[1]):
                vote = cast[own, labeler]
                # A labeler is taken to be right more often than not, which tells the classes apart.
                for_yes = (np.bincount(vote, yes, 3) + [2, 1, 1]) / (yes.sum() + 4)
                for_no = (np.bincount(vote, no, 3) + [1, 2, 1]) / (no.sum() + 4)
                odds[own] += np.log(for_yes[vote] / for_no[vote])
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, p.tolist(), strict=True))


def train_classifier(found: DataFrame, max_candidates: int = 50_000, steps: int = 500) -> np.ndarray | None:
    """Weights of a logistic span classifier, learnt from the labelers' votes in ``found``.

    Reliabilities come from the votes of all candidates, counted by pattern: there are at most
    27 patterns per kind.  The classifier is fitted on at most ``max_candidates`` of them, chosen by
    a hash.  None if there is no candidate.
    """
    spans = found.select(F.explode("spans").alias("s")).select("s.*").filter("votes IS NOT NULL")
    votes = {(r["kind"], r["votes"]): r["count"] for r in spans.groupBy("kind", "votes").count().collect()}
    if not votes:
        return None
    probability = reliabilities(votes)
    sample = spans.orderBy(F.xxhash64("kind", "start", "end", "votes"), "shape").limit(max_candidates).collect()
    x = np.array([[1.0, *r["shape"]] for r in sample])
    y = np.array([probability[r["kind"], r["votes"]] for r in sample])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-3)[:, None]).T @ x + np.eye(len(weights)) * 0.1
        move = np.linalg.solve(curve, x.T @ (y - p) - 0.1 * weights)
        weights += move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def reported(spans: str, weights: np.ndarray | None, least: float = 0.5) -> Column:
    """Array of (kind, start, end, certain) by start and then kind, from the spans of ``find_spans``.

    ``certain`` spans match a strict pattern; the others are candidates to which the classifier
    gives a probability of ``least`` or more.
    """
    keep = F.col(spans)
    if weights is not None:
        def likely(span: Column) -> Column:
            odds = F.lit(float(weights[0]))
            for k, w in enumerate(weights[1:].tolist()):
                odds = odds + F.get(span["shape"], F.lit(k)) * w
            return span["votes"].isNull() | (odds >= float(np.log(least / (1 - least))))

        keep = F.filter(keep, likely)
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(keep, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["votes"].isNull().alias("certain"))))
    return F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                  s["certain"].alias("certain")))


def personal_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row, see ``reported``.

    Offsets count characters, end exclusive.  Null and empty texts have no spans.  Repeated rows
    get equal results.  Texts may be of any length: the time grows in proportion.
    """
    found = stored(docs.select(F.col(doc_id), find_spans(text).alias("spans")), "personal-spans")
    return found.select(doc_id, reported("spans", train_classifier(found)).alias("spans"))


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as <EMAIL>.

    Texts are searched twice, first to train the classifier and then to replace, so that they need no shuffle.
    """
    found = stored(docs.select(find_spans(text).alias("spans")).filter(F.exists("spans", lambda s: s["votes"].isNotNull())),
                   "personal-spans")
    name = max(docs.columns, key=len) + "_spans"  # longer than any column, and so new
    return docs.withColumn(name, find_spans(text)).withColumn(name, reported(name, train_classifier(found))).withColumn(
        text, masked(text, name)).drop(name)


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["end"])
    return "".join([*out, text[at:]])


def masked(text: str, spans: str) -> Column:
    """Column of texts whose personal data are replaced by placeholders."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py(), s.as_py()) for t, s in zip(texts, found, strict=True)], pa.string())

    return replace(F.col(text), F.col(spans))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much personal data of each kind it holds, and where."""
    found = personal_spans(table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    strict = ("email", *_STRICT)
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in strict]
    return found.select("doc_id", *(n.cast("bigint").alias(f"n_{k}") for n, k in zip(counts, strict, strict=True)),
                        F.sha2(spans_text(certain), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
