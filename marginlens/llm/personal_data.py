"""Finding personal data by weak supervision, in DataFrame functions alone.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. Looser patterns propose further numbers, names of persons and postal
addresses. On each proposal three labelers vote: its shape, a gazetteer, and the
words before it. Expectation-maximisation estimates how reliable each labeler is
from the votes on all documents; its posteriors train the classifier that
accepts or refuses the proposals. Each kind of proposal is learned by itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.operators.ordering import materialize

# Possessive quantifiers and look-behinds keep the time linear on very long runs; what matches is the same.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
KINDS = tuple(PATTERNS)
# Numbers of eight digits and more that no strict pattern need match.
LOOSE = r"(?<![0-9A-Za-z@.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){7,18}+(?![0-9A-Za-z@])"
# Words before a number that hint at personal data.
CUES = "phone|tel|call|fax|mobile|cell|contact|card|visa|account|iban|passport|ssn|sms|whatsapp"
# First digits of payment cards, and trunk prefixes of phone numbers.
PREFIXES = "34|37|4|51|52|53|54|55|6011|65|00|01|02|03|07"
# Given names common in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alexander|Alice|Amanda|Andrea|Andreas|Andrew|Angela|Anna|Anne|Anthony|Antonio|Barbara|Benjamin|Brian|Camille|Carlos|Carmen|"
    "Caroline|Catherine|Charles|Charlotte|Christian|Christine|Christopher|Claire|Claudia|Daniel|David|Diego|Donald|Dorothy|Edward|"
    "Elena|Elisabeth|Elizabeth|Emily|Emma|Eric|Fernando|Florian|Francisco|Frank|George|Hannah|Hans|Heinz|Helen|Helga|Henry|Isabel|"
    "Jacques|James|Jason|Javier|Jean|Jennifer|Jessica|Johannes|John|Jonathan|Jorge|Joseph|Juan|Julia|Julien|Karen|Karin|Katharina|"
    "Kenneth|Kevin|Klaus|Laura|Linda|Lisa|Louis|Lucas|Luis|Manuel|Margaret|Maria|Marie|Mark|Markus|Martin|Mary|Matthew|Michael|"
    "Miguel|Monika|Nancy|Nathalie|Nicolas|Nicole|Olivier|Pablo|Patricia|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Rachel|Rebecca|"
    "Richard|Robert|Sabine|Samuel|Sandra|Sarah|Sebastian|Simon|Sofia|Sophie|Stefan|Stephen|Steven|Susan|Thomas|Timothy|Ursula|"
    "Victor|William|Wolfgang"
)
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora"
_CAPITAL = r"\p{Lu}(?:[\p{Ll}'’-]|(?<=['’-]|Mc)\p{Lu}){1,30}+(?!\p{L})"
NAME = (
    rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:(?<=(?:{TITLES})\.? ){_CAPITAL}(?: \p{{Lu}}\.)?+(?: {_CAPITAL}){{0,2}}+"
    rf"|(?:{GIVEN_NAMES})(?: \p{{Lu}}\.)?+(?: {_CAPITAL}){{1,2}}+)"
)
NAME_CUES = "mr|mrs|ms|dr|prof|herr|frau|madame|monsieur|señor|señora|dear|name|named|called|signed|regards|contact|patient|employee|customer|applicant"
# Last words of names of places and organisations.
_NO_PERSON = "Street|Road|Avenue|Square|Park|City|County|Hotel|Hospital|University|College|School|Company|Inc|Ltd|License|Award|Prize|Church|Island|River"
ADDRESS = (
    rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}[a-zA-Z]? (?:{_CAPITAL} ){{1,3}}?(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Court|Boulevard|Blvd|Square|Terrace)(?!\p{{L}})"
    rf"|[0-9]{{1,4}},? (?:rue|avenue|boulevard|place|chemin) (?:de |du |des |la |le ){{0,2}}{_CAPITAL}"
    rf"|\p{{Lu}}\p{{Ll}}{{1,30}}?(?:straße|strasse|gasse|allee|platz|weg) [0-9]{{1,4}}[a-z]?(?![\p{{L}}\p{{N}}])"
    rf"|(?:Calle|Avenida|Plaza) (?:de |del |la ){{0,2}}{_CAPITAL},? [0-9]{{1,4}}(?![0-9]))"
)
ADDRESS_CUES = "address|live|lives|living|lived|resides|residing|home|ship|deliver|send|mail|adresse|wohnt|wohnhaft|habite|domicile|vive|domicilio"
# A postcode with a town on either side, within the text after a street.
TOWN = r"^,?\s(?:[0-9]{4,5} \p{Lu}\p{Ll}|\p{Lu}[\p{Ll} ]{1,30},? (?:[A-Z]{2},? )?[0-9A-Z]{3,5})"
SHAPE = r"^(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[ -][0-9 -]{5,10})$"
# Kinds of spans that are voted on.
PROPOSED = {"number": LOOSE, "name": NAME, "address": ADDRESS}
_BEFORE = 24
_PLACED = "array<struct<start:int,end:int,match:string>>"


def _digits(span: Column) -> Column:
    return F.length(F.regexp_replace(span, "[^0-9]", ""))


def _placed(text: Column, pattern: str, matches: Column) -> Column:
    """All matches of pattern in text as an array of (start, end, match), offsets in code points."""
    gaps = F.split(text, pattern, -1)
    return F.aggregate(
        F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g")),
        F.struct(F.lit(0).alias("at"), F.array().cast(_PLACED).alias("out")),
        lambda s, x: F.struct(
            (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
            F.concat(s["out"], F.array(F.struct(
                (s["at"] + F.length(x["g"])).alias("start"),
                (s["at"] + F.length(x["g"]) + F.length(x["m"])).alias("end"),
                x["m"].alias("match"),
            ))).alias("out"),
        ),
        lambda s: s["out"],
    )


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(999)) <= 255)
    if kind == "card":
        return _digits(match).between(12, 19) & F.call_function("luhn_check", F.regexp_replace(match, "[ -]", ""))
    if kind == "phone":
        return _digits(match).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Strict spans of one kind: (start, place of the kind in KINDS, kind, end)."""
    matches, valid = F.col(f"pii_{kind}"), lambda m: _valid(kind, m)
    # Offsets are worked out only where a match is valid; most texts have none.
    placed = F.when(F.exists(matches, valid), _placed(text, PATTERNS[kind], matches)).otherwise(F.array().cast(_PLACED))
    return F.transform(F.filter(placed, lambda x: valid(x["match"])), lambda x: F.struct(
        x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"), x["end"].alias("end")
    ))


def _reliabilities(patterns: dict[int, int], labelers: int = 3, rounds: int = 50) -> dict[int, float]:
    """For every pattern of votes (a bit per labeler), the probability that such a span is personal data.

    Expectation-maximisation over the counts of the 2**labelers patterns:
    labelers are taken to err independently of each other.
    """
    hit, false, prior = [0.7] * labelers, [0.2] * labelers, 0.3
    posterior = {v: 0.0 for v in range(1 << labelers)}
    for _ in range(rounds):
        for votes in posterior:
            yes, no = prior, 1 - prior
            for i in range(labelers):
                yes *= hit[i] if votes >> i & 1 else 1 - hit[i]
                no *= false[i] if votes >> i & 1 else 1 - false[i]
            posterior[votes] = yes / (yes + no)
        real = sum(n * posterior[v] for v, n in patterns.items()) + 1
        other = sum(n * (1 - posterior[v]) for v, n in patterns.items()) + 1
        prior = real / (real + other)
        for i in range(labelers):
            voted = {v: n for v, n in patterns.items() if v >> i & 1}
            # Labelers are better than chance: a vote counts for personal data, never against it.
            hit[i] = min(0.99, max(0.5, (sum(n * posterior[v] for v, n in voted.items()) + 0.7) / (real + 1)))
            false[i] = min(0.5, max(0.01, (sum(n * (1 - posterior[v]) for v, n in voted.items()) + 0.2) / (other + 1)))
    return posterior


def _weights(seen: list[tuple[int, int, int]], posterior: dict[int, float]) -> tuple[float, dict[str, float]]:
    """Naive Bayes over votes, number of digits and number of separators, from posteriors as soft labels."""
    totals, counts = [1.0, 1.0], {}
    for votes, form, n in seen:
        for k, share in enumerate((1 - posterior[votes], posterior[votes])):
            totals[k] += n * share
            for feature in (f"v{votes}", f"f{form}"):
                counts.setdefault(feature, [0.5, 0.5])[k] += n * share
    ratio = lambda no, yes: math.log((yes / totals[1]) / (no / totals[0]))
    return math.log(totals[1] / totals[0]), {f: ratio(*c) for f, c in counts.items()}


def _votes(kind: str, text: Column, x: Column) -> tuple[Column, Column, Column]:
    """Votes of the labelers on a proposal: its shape, a gazetteer, and words before it."""
    match = x["match"]
    before = F.lower(F.substring(text, F.greatest(F.lit(1), x["start"] - (_BEFORE - 1)), F.least(F.lit(_BEFORE), x["start"])))
    cue = lambda words: F.regexp_like(before, F.lit(rf"(?U)\b(?:{words})\b"))
    if kind == "name":
        return ~F.regexp_like(match, F.lit(rf"(?: |^)(?:{_NO_PERSON})$")), F.regexp_like(match, F.lit(rf"^(?:{GIVEN_NAMES})\b")), cue(NAME_CUES)
    if kind == "address":
        after = F.substring(text, x["end"] + 1, F.lit(48))
        return F.regexp_like(after, F.lit(r"^(?:[,.;\n]|$)")), F.regexp_like(after, F.lit(TOWN)), cue(ADDRESS_CUES)
    return F.regexp_like(match, F.lit(SHAPE)), F.regexp_like(F.regexp_replace(match, "[^0-9]", ""), F.lit(f"^(?:{PREFIXES})")), cue(CUES)


def _form(kind: str, match: Column) -> Column:
    """What the classifier knows of a proposal besides its votes: digits and separators, or words."""
    if kind == "number":
        return _digits(match) * 10 + F.least(F.lit(9), F.length(match) - _digits(match))
    return F.least(F.lit(9), F.size(F.split(match, " ")))


def personal_data(documents: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Spans of personal data in every text of `documents`, with its columns `keep` (all by default).

    Adds pii_base and pii_spans, in place of columns of these names: arrays of
    (start, place, kind, end) by start, then in the order of KINDS and PROPOSED,
    with offsets in code points and end exclusive. pii_base has what the strict
    patterns find; pii_spans adds accepted proposals of the kinds in PROPOSED.
    Null or empty texts have none; repeated rows are all returned.
    """
    kept = [c for c in keep or documents.columns if c not in ("pii_base", "pii_spans")]
    text = F.coalesce("text", F.lit(""))
    # Characters without which a pattern can't match; looking for them is far cheaper.
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    matches = lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = documents.select(F.struct(*kept).alias("row"), "text").withColumns(
        {f"pii_{k}": F.when(needs.get(k, F.lit(True)), matches(p)).otherwise(F.array().cast("array<string>")) for k, p in PATTERNS.items()}
        | {f"pii_{k}": matches(p) for k, p in PROPOSED.items()}
    )
    placed = {
        f"pii_{k}": F.when(F.size(f"pii_{k}") > 0, _placed(text, p, F.col(f"pii_{k}"))).otherwise(F.array().cast(_PLACED))
        for k, p in PROPOSED.items()
    }
    found = found.withColumns({"pii_base": F.array_sort(F.concat(*(_spans(text, k) for k in KINDS)))} | placed)
    apart = lambda x: ~F.exists("pii_base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))

    def proposals(place: int, kind: str) -> Column:
        votes = lambda x: sum(v.cast("int") * (1 << i) for i, v in enumerate(_votes(kind, text, x)))
        return F.transform(F.filter(f"pii_{kind}", apart), lambda x: F.struct(
            x["start"].alias("start"), F.lit(len(KINDS) + place).alias("place"), F.lit(kind).alias("kind"), x["end"].alias("end"),
            votes(x).alias("votes"), _form(kind, x["match"]).alias("form"),
        ))

    proposed = F.concat(*(proposals(i, kind) for i, kind in enumerate(PROPOSED)))
    found = materialize(found.select("row", "pii_base", proposed.alias("pii_loose")))
    # At most 8 patterns of votes times 200 forms for each kind, whatever the size of the corpus.
    seen = found.select(F.explode("pii_loose").alias("x")).groupBy("x.kind", "x.votes", "x.form").count().orderBy("kind", "votes", "form").collect()
    weights = {}
    for kind in PROPOSED:
        own = [tuple(r)[1:] for r in seen if r[0] == kind]
        patterns = reduce(lambda d, r: d | {r[0]: d.get(r[0], 0) + r[2]}, own, {})
        bias, learned = _weights(own, _reliabilities(patterns))
        weights |= {kind: bias} | {kind + feature: w for feature, w in learned.items()}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    score = lambda x: weight[x["kind"]] + weight[F.concat(x["kind"], F.lit("v"), x["votes"])] + weight[F.concat(x["kind"], F.lit("f"), x["form"])]
    added = F.transform(F.filter("pii_loose", lambda x: score(x) > 0), lambda x: F.struct(
        *(x[c].alias(c) for c in ("start", "place", "kind", "end"))
    ))
    return found.select("row.*", "pii_base", F.array_sort(F.concat("pii_base", added)).alias("pii_spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """Text with every span replaced by its kind in brackets; of overlapping spans the first is named."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start,
        lambda s, x: F.when(x["start"] < s["at"], F.struct(F.greatest(s["at"], x["end"]).alias("at"), s["out"].alias("out"))).otherwise(F.struct(
            x["end"].alias("at"),
            F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), x["kind"], F.lit("]")).alias("out"),
        )),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    ))
