"""Secret scan over every version of every file, by way of a ledger of text contents.

A text is named by the SHA-256 of its bytes. The ledger is an append-only Parquet folder that
says which rules have seen which contents and what they found; a run scans only contents that
some rule has not seen yet, each once, however many paths or versions share it. Findings are then
joined back to all of them. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelens.session import materialize, work_dir


class Rule(NamedTuple):
    kind: str
    pattern: str
    #: A finding counts when this group of the match has at least ``least`` characters.
    group: int = 0
    least: int = 1
    #: Texts without this string cannot match.
    gate: str = ""

    @property
    def version(self) -> str:
        """Changes with the rule, so that an edited rule sees all contents again."""
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


#: In order of report. The first three are the base kinds.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Up to the END line, whatever stands between; without one, the header lines and the key body.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:"
         r"(?:[^-]|-(?!----(?:BEGIN|END) [A-Z ]{0,40}PRIVATE KEY-----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
         r"|(?:\s++(?<=\n)[A-Za-z][A-Za-z0-9-]*+:[^\n]*+)*+[A-Za-z0-9+/=\s]*+)", 0, 1, "PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 1, "gh"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", 0, 1, "xox"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}", 0, 1, "AIza"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}", 0, 1, "k_live_"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1, "eyJ"),
    Rule("url_login", r"(?<=://)[A-Za-z0-9._-]++:[^\s:/@]++(?=@)", 0, 1, "://"),
)
BASE_KINDS = ("assign", "access", "hex")

FINDS = "array<struct<start:int,ord:int,kind:string,end:int,version:string>>"
LEDGER = f"blob string, versions array<string>, finds {FINDS}"


def _pieces(rule: Rule, order: int) -> Column:
    """Per match of ``rule`` in ``text``: length of the text before it, its own length, whether it counts.

    ``split`` and ``regexp_extract_all`` walk the same leftmost matches, so lengths add up to places.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    measured = F.transform(F.filter(found, lambda m: m["hit"].isNotNull()), lambda m: F.struct(
        F.char_length(m["gap"]).alias("gap"), F.char_length(m["hit"]).alias("hit"),
        (F.char_length(m["part"]) >= rule.least).alias("counts"),
        F.lit(order).alias("ord"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
    ))
    may = F.array_contains("todo", rule.version)
    if rule.gate:
        may = may & F.contains(text, F.lit(rule.gate))
    return F.when(may & text.rlike(rule.pattern), measured)


def _scan(fresh: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for contents (``blob``, ``text``) and the rule versions still ``todo`` for them."""
    pieces = fresh.select("blob", "todo", F.filter(
        F.array(*[_pieces(rule, i) for i, rule in enumerate(rules)]), lambda p: p.isNotNull()).alias("pieces"))
    each = pieces.select("blob", "todo", F.posexplode_outer(F.flatten("pieces")).alias("at", "m"))
    places = each.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(
        Window.partitionBy("blob", "m.ord").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    find = F.when(F.col("m.counts"), F.struct(
        (F.col("end") - F.col("m.hit")).alias("start"), "m.ord", "m.kind", "end", "m.version"))
    return places.groupBy("blob").agg(F.first("todo").alias("versions"), F.array_sort(F.collect_list(find)).alias("finds"))


def content_name(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def update_ledger(texts: DataFrame, ledger_dir: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents in ``texts`` that some rule has not seen, and append the outcome to the ledger."""
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_dir)
    seen = spark.read.schema(LEDGER).parquet(ledger_dir).groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("seen"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = texts.select(content_name(text).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    fresh = contents.join(seen, "blob", "left").select(
        "blob", "text", F.when(F.col("seen").isNull(), wanted).otherwise(F.array_except(wanted, "seen")).alias("todo"))
    _scan(fresh.where(F.size("todo") > 0), rules).write.mode("append").parquet(ledger_dir)


def with_finds(docs: DataFrame, ledger_dir: str | None = None, text_col: str = "text",
               rules: tuple[Rule, ...] = RULES, columns: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` wrapped as ``doc``, with ``finds``: start, end (exclusive, in characters) and kind.

    ``columns`` are those to wrap, by default all; without the text, the rows are much cheaper to join.

    ``ledger_dir`` is kept between runs; without one, the run gets a ledger of its own. Null texts
    count as empty ones. Every row of ``docs`` comes back once, repeated rows included.
    """
    ledger_dir = ledger_dir or work_dir(docs.sparkSession, "secret-ledger")
    update_ledger(docs, ledger_dir, text_col, rules)
    current = [rule.version for rule in rules]
    ledger = docs.sparkSession.read.schema(LEDGER).parquet(ledger_dir).where(F.size("finds") > 0)
    finds = ledger.groupBy("blob").agg(F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.collect_list("finds")), lambda f: f["version"].isin(current)))).alias("finds"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns or docs.columns]).alias("doc"), content_name(F.col(text_col)).alias("blob"))
    joined = rows.join(materialize(finds, "secret-finds"), "blob", "left")
    return joined.select("doc", F.coalesce("finds", F.array().cast(FINDS)).alias("finds"))


def _listed(finds: Column) -> Column:
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Number of findings per base kind, and all places as ``kind:start:end``."""
    of = lambda kind: F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        F.col(f"doc.{id_col}").alias(id_col), *[of(kind) for kind in BASE_KINDS],
        F.sha2(_listed(F.filter("finds", lambda f: f["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("finds")).alias("spans"),
    )


def redact(docs: DataFrame, ledger_dir: str | None = None, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with every finding in their text replaced by ``mask``; overlapping ones by one mask.

    Rows without findings are unchanged, null texts included. A column ``n_chars`` follows the new text.
    """
    found = with_finds(docs, ledger_dir, text_col)
    text = F.col("doc")[text_col]
    rest = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    cut = F.aggregate("finds", rest, lambda a, f: F.when(f["end"] <= a["at"], a).otherwise(F.struct(
        F.when(f["start"] < a["at"], a["done"]).otherwise(
            F.concat(a["done"], F.substr(text, a["at"] + 1, f["start"] - a["at"]), F.lit(mask))).alias("done"),
        f["end"].alias("at"))), lambda a: F.concat(a["done"], F.substr(text, a["at"] + 1)))
    clean = found.select("doc", F.when(F.size("finds") > 0, cut).otherwise(text).alias("clean"))
    new = {text_col: F.col("clean"), "n_chars": F.char_length("clean").cast("bigint")}
    return clean.select(*[
        F.when(F.col("clean").eqNullSafe(text), F.col("doc")[c]).otherwise(new[c]).alias(c) if c in new else F.col("doc")[c].alias(c)
        for c in docs.columns])
