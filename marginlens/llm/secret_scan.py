"""Finding secrets in text: fixed patterns, and a character network for the rest.

Passwords after a telling word, access key ids and long hexadecimal strings are
found by pattern. Every other long token with letters and digits is a candidate:
a convolutional network reads the whole token with the characters around it.
It is trained on labelled findings, and its threshold keeps a stated recall.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm.convolution import RESERVED, ConvolutionalClassifier, packed
from marginlens.llm.words import chunks, code_points
from marginlens.sources.runtime import ship_package

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "other")
_WORDS = ("passw", "secret", "token", "apikey", "api_key")
# Lengths from which a token is a candidate, and that the patterns ask for.
LEAST = {"assign": 12, "access": 18, "hex": 16, "other": 16}
RECALL = 0.95
_AROUND = 24
_TOKEN_CHARS = string.ascii_letters + string.digits + "+/_.=-"


def _table(chars: str) -> np.ndarray:
    table = np.zeros(129, bool)
    table[[ord(c) for c in chars]] = True
    return table


_HEX, _TOKEN, _DIGIT, _LETTER = map(_table, ("0123456789abcdef", _TOKEN_CHARS, string.digits, string.ascii_letters))


def _runs(inside: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    long = edges[1::2] - edges[::2] >= least
    return edges[::2][long], edges[1::2][long]


def _symbols(before: str, token: str, after: str) -> np.ndarray:
    """Characters as symbols; those of the token differ from those around it."""
    around = lambda s: np.minimum(np.frombuffer(s.encode("utf-32-le", "surrogatepass"), np.uint32), 127).astype(np.int64) + RESERVED
    return np.concatenate([around(before), around(token) + 128, around(after)])


# Words that names of files, addresses and programs are often made of.
WORDS = (
    "account action address admin after app archive array asset author back base blog board book box buffer build button cache call "
    "camera card cart case category change chapter chart check city class client code color comment common config content control "
    "copy core count country create customer data date default delete design detail device display doc document download draft edit "
    "email error event export factory field file filter final find first font form frame game gallery get group guide handler header "
    "health help history home house image import index info input invoice item job key label language last layout level library line "
    "link list local login main manager map market max media member menu message method min mobile model module music name network "
    "news note number object office old open option order output page panel paper part photo plan player post price product profile"
).split()


def labelled_findings(n: int = 12000, seed: int = 5) -> list[tuple[str, str, str, int]]:
    """Invented findings to learn from: text before, token, text after, and 1 for a secret.

    The others are what long tokens with digits mostly are: identifiers, file
    names, parts of addresses, versions, dates, ids of products and documents.
    """
    draw = random.Random(seed)
    text = lambda chars, low, high: "".join(draw.choices(chars, k=draw.randint(low, high)))
    letters = lambda: text(string.ascii_lowercase, 3, 9)
    word = lambda: draw.choice(WORDS) if draw.random() < 0.8 else letters()
    words = lambda low, high: [word() for _ in range(draw.randint(low, high))]
    number = lambda: str(draw.randint(0, 10 ** draw.randint(1, 6)))
    date = lambda sep: sep.join((str(draw.randint(1990, 2035)), f"{draw.randint(1, 12):02}", f"{draw.randint(1, 28):02}"))
    clock = lambda sep: sep.join(f"{draw.randint(0, 59) % top:02}" for top in (24, 60, 60))
    version = lambda: ".".join(str(draw.randint(0, 30)) for _ in range(draw.randint(2, 4)))
    ending = lambda: draw.choice(("jpg", "png", "pdf", "html", "py", "csv", "tar.gz", "zip", "mp4", "js", "txt", "docx"))
    anycase, upper = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits
    secrets = (
        lambda: text(anycase, 20, 64),
        lambda: text(anycase + "+/", 24, 88) + draw.choice(["", "=", "=="]),
        lambda: draw.choice(["ghp_", "sk_live_", "xoxb-", "pk-", "key-"]) + text(anycase, 20, 40),
        lambda: ".".join(text(anycase + "_-", 16, 60) for _ in range(3)),
        lambda: text(upper, 20, 40),
        lambda: text(string.ascii_lowercase + string.digits, 20, 40),
    )
    others = (
        lambda: "-".join(words(2, 6)) + "-" + number(),
        lambda: "/".join(words(2, 5)) + f"/{number()}." + ending(),
        lambda: "/".join([date("/"), *words(1, 2)]) + "-" + "-".join(words(1, 5)),
        lambda: f"{word()}.{word()}{draw.randint(1, 99)}.example.com/" + "/".join(words(0, 3)),
        lambda: date("-") + "T" + clock(draw.choice(".-")) + draw.choice(["", "Z", ".000Z", "+00"]),
        lambda: "_".join(words(2, 4)) + draw.choice(["", "_"]) + number(),
        lambda: "_".join(words(2, 4)).upper() + "_" + number(),
        lambda: word() + "".join(w.capitalize() for w in words(2, 5)) + number(),
        lambda: "".join(w.capitalize() for w in words(2, 4)) + number() + draw.choice(["", "." + ending()]),
        lambda: "".join(words(3, 4)) + number(),
        lambda: draw.choice(["IMG", "DSC", "VID", "Scan", "PXL", "Screenshot"]) + draw.choice("_-") + date("") + draw.choice("_-") + clock("") + "." + ending(),
        lambda: "-".join(words(1, 3)) + "-" + version() + "." + ending(),
        lambda: "-".join(words(1, 2)) + "_" + date(draw.choice(["-", "", "_"])) + draw.choice(["", "_final", "_v2"]) + "." + ending(),
        lambda: ".".join(words(2, 5)) + "." + "".join(w.capitalize() for w in words(1, 3)) + number(),
        lambda: "-".join(text(upper, 2, 5) for _ in range(2)) + "-" + date("") + "-" + number(),
        lambda: draw.choice("+-=._") * draw.randint(12, 40) + word() + number(),
    )
    cues = ("key: ", "auth ", "credential=", "bearer ", "export KEY=", "")
    found = []
    for i in range(n):
        label = i % 2
        # Some others stand after a cue as well, so that the cue alone decides nothing.
        cue = draw.choice(cues) if label or draw.random() < 0.2 else draw.choice(["", "see ", "https://", "file ", "in "])
        found.append(((" ".join(words(3, 5)) + " " + cue)[-_AROUND:], draw.choice(secrets if label else others)(), " " + word(), label))
    return found


def learn_secrets(findings: Sequence[tuple[str, str, str, int]], recall: float = RECALL) -> tuple[ConvolutionalClassifier, float]:
    """A network and its threshold, set on a third of the findings that it isn't trained on.

    The threshold lies between the score that keeps the wanted recall and the next lower one of a finding that is no secret.
    """
    symbols = [_symbols(*f[:3]) for f in findings]
    labels = np.array([f[3] for f in findings], np.float32)
    network = ConvolutionalClassifier(RESERVED + 256, widths=(3, 5))
    aside = np.arange(len(findings)) % 3 == 2
    network.train([s for s, a in zip(symbols, aside, strict=True) if not a], labels[~aside], drop=0.1)
    logits = network.logits(*packed([s for s, a in zip(symbols, aside, strict=True) if a and len(s)], network.gap))
    secret = labels[aside] == 1
    keeps = np.quantile(logits[secret], 1 - recall, method="lower")
    below = logits[~secret & (logits < keeps)]
    return network, float((keeps + below.max()) / 2 if len(below) else keeps)


def _patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans of the patterns that need a search: start, place of the kind, end. Too short matches are dropped, not retried."""
    found = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    return found


def find_secrets(documents: DataFrame, findings: Sequence[tuple[str, str, str, int]] | None = None) -> DataFrame:
    """doc_id, base and spans of (doc_id, text): arrays of (start, place, end) with place in KINDS.

    base holds the spans of the patterns; spans adds tokens that the network
    takes for secrets, where no pattern matches. Offsets are in code points,
    ends exclusive. Null or empty texts have no spans.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(learn_secrets(findings or labelled_findings()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network, threshold = shared.value
        for batch in batches:
            texts, base, spans = batch["text"].fillna("").tolist(), [], []
            for low, high in chunks(texts):
                own = texts[low:high]
                found = [_patterns(t) for t in own]
                codes, starts, _ = code_points(own)
                codes = np.minimum(codes, 128)
                text_of = lambda at: np.searchsorted(starts, at, "right") - 1
                begin, end = _runs(_HEX[codes], LEAST["hex"])
                for i, b, e in zip(text_of(begin), begin, end, strict=True):
                    found[i].append((int(b - starts[i]), 2, int(e - starts[i])))
                base += [sorted(f) for f in found]
                begin, end = _runs(_TOKEN[codes], LEAST["other"])
                candidates = []
                for i, b, e in zip(text_of(begin), begin, end, strict=True):
                    if not (_DIGIT[codes[b:e]].any() and _LETTER[codes[b:e]].any()):
                        continue
                    b, e = int(b - starts[i]), int(e - starts[i])
                    if all(f[2] <= b or e <= f[0] for f in found[i]):
                        candidates.append((i, b, e))
                if candidates:
                    symbols = [_symbols(own[i][max(0, b - _AROUND) : b], own[i][b:e], own[i][e : e + _AROUND]) for i, b, e in candidates]
                    for (i, b, e), logit in zip(candidates, network.logits(*packed(symbols, network.gap)), strict=True):
                        if logit >= threshold:
                            found[i].append((b, 3, e))
                spans += [sorted(f) for f in found]
            rows = lambda lists: [[dict(zip(("start", "place", "end"), s, strict=True)) for s in f] for f in lists]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": rows(base), "spans": rows(spans)})

    span = "array<struct<start:int,place:int,end:int>>"
    return documents.select("doc_id", "text").mapInPandas(scan, f"doc_id long, base {span}, spans {span}")


def secret_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["place"]), x["start"], x["end"])), ",")
