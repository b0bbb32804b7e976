"""Search for secrets by many patterns at once, in SQL functions only.

Every pattern is turned into a Boolean query over trigrams that any match must
hold.  An inverted index lists the documents of each trigram that the queries
name; intersecting its postings leaves few candidates for each pattern, and only
those are searched.  Patterns without a mandatory trigram search every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kind
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.llm.line_dedup import LOWER, UPPER
from ferryline.llm.storage import spare_prefix


@dataclass(frozen=True)
class Rule:
    """A pattern; matches count if ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments of named secrets, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that issuers of keys document.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("url_password", r"[a-z]{2,10}://[A-Za-z0-9_.-]+:[A-Za-z0-9_.%+-]{3,}@"),
)


def trigram_query(pattern: str, most: int = 64) -> list[list[list[str]]]:
    """Trigrams in lower case that each match of ``pattern`` must hold.

    The result is a conjunction of alternatives, each a list of trigrams that
    occur together.  It is empty if no trigram is mandatory.
    """
    clauses: list[list[list[str]]] = []

    def strings(items: list) -> set[str] | None:
        """All strings that the items can match, if they are few."""
        found = {""}
        for op, value in items:
            if op is kind.LITERAL:
                own = {chr(value).lower()}
            elif op is kind.IN and all(x[0] is kind.LITERAL for x in value):
                own = {chr(x[1]).lower() for x in value}
            elif op is kind.BRANCH:
                parts = [strings(list(x)) for x in value[1]]
                own = None if None in parts else set().union(*parts)
            elif op is kind.SUBPATTERN:
                own = strings(list(value[3]))
            elif op is kind.MAX_REPEAT and value[:2] == (0, 1):
                own = strings(list(value[2]))
                own = own and own | {""}
            else:
                own = None
            if own is None or len(found) * len(own) > most:
                return None
            found = {a + b for a in found for b in own}
        return found

    def close(found: set[str]) -> None:
        if min(map(len, found)) >= 3:
            clauses.append(sorted({tuple(sorted({x[i : i + 3] for i in range(len(x) - 2)})) for x in found}))

    def walk(items: list) -> None:
        run: list = []
        for item in items:
            if strings([*run, item]) is not None:
                run.append(item)
                continue
            close(strings(run))
            run = []
            if item[0] is kind.SUBPATTERN:
                walk(list(item[1][3]))
            elif item[0] is kind.MAX_REPEAT and item[1][0] > 0:
                walk(list(item[1][2]))
            elif strings([item]) is not None:
                run = [item]
        close(strings(run))

    walk(list(patterns.parse(pattern)))
    return [[list(x) for x in clause] for clause in clauses]


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (``trigram``, ``doc_id``, ``text_key``) for each named trigram that a text holds."""
    text = F.translate("text", UPPER, LOWER)
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_lower"), t))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("_lower"))
            .select(F.explode(held).alias("trigram"), "doc_id", "text_key"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id``, ``text_key`` and the names of the ``rules`` whose trigram query the document meets."""
    queries = {rule.name: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for together in clause for t in together})
    number = {t: i for i, t in enumerate(trigrams)}
    words = [f"held_{i}" for i in range(-(-len(trigrams) // 62))]
    at = F.element_at(F.create_map(*(F.lit(x) for pair in number.items() for x in pair)), F.col("trigram"))
    found = postings(docs, trigrams).withColumn("at", at).groupBy("doc_id", "text_key").agg(*(
        F.bit_or(F.when(F.floor(F.col("at") / 62) == i, F.expr("shiftleft(1L, at % 62)")).otherwise(F.lit(0).cast("long"))).alias(word)
        for i, word in enumerate(words)))

    def all_held(together: list[str]) -> Column:
        masks = [sum(1 << number[t] % 62 for t in together if number[t] // 62 == i) for i in range(len(words))]
        return reduce(Column.__and__, (F.col(word).bitwiseAND(F.lit(mask)) == mask for word, mask in zip(words, masks, strict=True) if mask))

    met = [F.when(reduce(Column.__and__, (reduce(Column.__or__, map(all_held, clause)) for clause in query)), F.lit(name)) for name, query in queries.items()]
    return found.select("doc_id", "text_key", F.array_compact(F.array(*met)).alias("rules")).where(F.size("rules") > 0)


def spans(text: Column, rule: Rule) -> Column:
    """All matches from left to right as an array of (``start``, ``kind``, ``end``) in characters, the end exclusive."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    around = F.split(text, rule.pattern, -1)
    parts = F.zip_with(F.slice(around, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), checked.alias("checked")),
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match["whole"]).alias("size"), F.length(match["checked"]).alias("checked")))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,checked:int>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["size"]
        one = F.struct(start.alias("start"), F.lit(rule.name).alias("kind"), end.alias("end"), part["checked"].alias("checked"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda done: done["found"])
    return F.transform(F.filter(found, lambda x: x["checked"] >= rule.least), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every row of ``docs`` with one column per rule, ``found_<name>``, that lists the spans of its matches.

    A null text is searched as an empty one.  Other columns stay as they are,
    except that a column of the same name as a new one gives way to it.
    """
    own = spare_prefix(docs)
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    hits = candidates(docs, indexed).select(*(F.col(c).alias(f"{own}{c}") for c in ("doc_id", "text_key", "rules")))
    marked = docs.withColumn(f"{own}row_key", F.xxhash64("text"))
    joined = marked.join(hits, F.col("doc_id").eqNullSafe(F.col(f"{own}doc_id")) & (F.col(f"{own}row_key") == F.col(f"{own}text_key")), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    found = {f"found_{rule.name}": F.when(F.array_contains(f"{own}rules", rule.name), spans(text, rule)).otherwise(none) if rule in indexed else spans(text, rule) for rule in rules}
    return joined.select(*(f"`{c}`" for c in docs.columns if c.lower() not in found), *(column.alias(name) for name, column in found.items()))


def secret_spans(docs: DataFrame) -> DataFrame:
    """For each document: matches of each base rule, a digest of their spans, and the spans of all rules.

    Spans are written ``kind:start:end``, ordered by start and then by the order of the rules.
    """
    rules = BASE_RULES + MORE_RULES

    def listed(some: tuple[Rule, ...]) -> Column:
        """Spans of these rules, joined by commas."""
        ranked = [F.transform(f"found_{rule.name}", lambda x, i=i: F.struct(x["start"].alias("start"), F.lit(i).alias("rank"), x["kind"].alias("kind"), x["end"].alias("end"))) for i, rule in enumerate(some)]
        return F.array_join(F.transform(F.array_sort(F.concat(*ranked)), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return find_secrets(docs.select("doc_id", "text"), rules).select(
        "doc_id", *(F.size(f"found_{rule.name}").cast("long").alias(f"n_{rule.name}") for rule in BASE_RULES),
        F.sha2(listed(BASE_RULES).cast("binary"), 256).alias("base_sha256"), listed(rules).alias("spans"))
