"""Secrets in texts: strong patterns, and weak ones that count only where their other parts are near.

Everything is an expression over the row, so a scan needs no shuffle and no
Python. A password, key or hex string of sufficient length is a secret by
itself. Account names, short passwords, bare 40-letter keys and endpoints are
common in harmless text; they are parts of one credential, reported only where
an interval join finds the complementary part within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Between a name and its value: ``name = "value``.
GIVES = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){GIVES}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"
KINDS = ("assign", "access", "hex", "identifier", "password", "endpoint")

#: Names may follow an underscore, as in ``DB_USER``, but no letter or digit.
START = r"(?<![\p{L}\p{N}])"
WHO = r"user|username|login|account|client_?id|access_?key_?id"
WHAT = r"pwd|pass|password|passwd|secret|token|api_?key|secret_?key|secret_?access_?key"
#: A named account or key identifier, a named password or key, an address.
IDENTIFIER = rf"(?i:{START}({WHO})){GIVES}([^\s\"',;]{{3,}}+)"
PASSWORD = rf"(?i:{START}({WHAT})){GIVES}([^\s\"',;]{{4,}}+)"
KEY = r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
#: A key that is not the value of one of these names; with such a value, the group is empty.
BARE_KEY = rf"(?i:{START}(?:{WHO}|{WHAT})){GIVES}{KEY}|(?<![A-Za-z0-9+/])({KEY})"
ENDPOINT = rf"(?i:{START}[a-z][a-z0-9+.-]{{1,20}}+://[^\s\"'<>]++|{START}(host|server|endpoint){GIVES}[^\s\"',;]{{3,}}+)"
#: Letters from one part of a credential to the next.
SCOPE = 200

SPAN = "struct<start: long, kind: int, end: long>"


def _running(items: str, carry: str, step: str, keep: str, out: str) -> str:
    """SQL for spans made while going through an array from the left.

    ``seen.carry`` is a number that ``step`` renews after each item ``x``; where
    ``keep`` holds, ``out`` is added. Adding to an array copies it, so spans are
    gathered in blocks, and time stays close to linear in the number of items.
    """
    none = f"CAST(array() AS array<{SPAN}>)"
    block = f"""aggregate(block, named_struct('carry', done.carry, 'out', {none}),
        (seen, x) -> named_struct('carry', {step}, 'out', IF({keep}, array_append(seen.out, {out}), seen.out)))"""
    cut = "int(greatest(ceil(sqrt(size(whole))), 1))"
    return f"""
        transform(array({items}), whole -> aggregate(
            transform(sequence(1, greatest(size(whole), 1), {cut}), i -> slice(whole, i, {cut})),
            named_struct('carry', {carry}, 'blocks', CAST(array() AS array<array<{SPAN}>>)),
            (done, block) -> transform(array({block}), made ->
                named_struct('carry', made.carry, 'blocks', array_append(done.blocks, made.out)))[0],
            done -> flatten(done.blocks)))[0]"""


def _spans(kind: int, pattern: str, group: int = 0, least: int = 0) -> str:
    """SQL for all matches of a pattern in ``text`` whose group has ``least`` letters, in order."""
    quoted = "r'" + pattern.replace("'", r"\x27") + "'"
    hits = f"regexp_extract_all(text, {quoted}, 0)"
    parts = f"regexp_extract_all(text, {quoted}, {group})"
    found = f"split(text, {quoted}, -1), {hits}, {parts}" if group else f"split(text, {quoted}, -1), {hits}"
    names, part = ("gap: string, hit: string, part: string", "part") if group else ("gap: string, hit: string", "hit")
    start = "seen.carry + char_length(x.gap)"
    return _running(
        f"CAST(arrays_zip({found}) AS array<struct<{names}>>)", "0L", f"{start} + coalesce(char_length(x.hit), 0)",
        f"char_length(x.{part}) >= {least}",
        f"named_struct('start', {start}, 'kind', {kind}, 'end', {start} + char_length(x.hit))")


def _where(condition: str, spans: str) -> Column:
    return F.expr(f"CASE WHEN {condition} THEN {spans} ELSE CAST(array() AS array<{SPAN}>) END")


def _near(spans: str, others: str) -> str:
    """SQL for those spans that have one of the others within ``SCOPE`` letters.

    Both are sorted together: the others by start, and each span by the last
    start still near it. Of the others passed by then, the furthest end decides.
    """
    def placed(array: str, at: str, asks: int) -> str:
        return f"""transform({array}, y -> named_struct(
            'at', {at}, 'asks', {asks}, 'start', y.start, 'kind', y.kind, 'end', y.end))"""

    return _running(
        f"array_sort(concat({placed(others, 'y.start', 0)}, {placed(spans, f'y.end + {SCOPE}', 1)}))",
        f"{-SCOPE - 1}L", "IF(x.asks = 0, greatest(seen.carry, x.end), seen.carry)",
        f"x.asks = 1 AND x.start <= seen.carry + {SCOPE}",
        "named_struct('start', x.start, 'kind', x.kind, 'end', x.end)")


def with_spans(rows: DataFrame) -> DataFrame:
    """Add ``base`` and ``linked`` to rows with a non-null ``text``: arrays of ``start, kind, end`` by start.

    Positions count code points and ends are exclusive; ``kind`` is a place in
    ``KINDS``. Matches of one kind do not overlap; those of different kinds may.
    """
    found = rows.select(
        "*",
        _where("text RLIKE r'(?i:password|passwd|secret|token|api_?key)'", _spans(0, ASSIGN, 2, 12)).alias("assign"),
        _where("contains(text, 'AKIA')", _spans(1, ACCESS, 0, 18)).alias("access"),
        _where(f"text RLIKE r'{HEX}'", _spans(2, HEX)).alias("hex"),
        F.expr("contains(text, '=') OR contains(text, ':')").alias("named"))
    parts = found.select(
        "*",
        _where("named", _spans(3, IDENTIFIER, 2)).alias("names"),
        _where("named", _spans(4, PASSWORD, 2)).alias("passwords"),
        _where("named", _spans(5, ENDPOINT)).alias("endpoints"))
    keyed = parts.select("*", F.expr("concat(names, access)").alias("who")).select(
        "*", _where("size(who) > 0", _spans(4, BARE_KEY, 1, 40)).alias("keys"))
    sides = keyed.select("*", F.expr("concat(passwords, keys, assign)").alias("what"))
    linked = f"""concat(
        {_near('names', 'what')},
        {_near('concat(passwords, keys)', 'who')},
        {_near(_near('endpoints', 'who'), 'what')})"""
    return sides.select(*rows.columns, F.expr("array_sort(concat(assign, access, hex))").alias("base"),
                        _where("size(who) > 0 AND size(what) > 0", linked).alias("linked"))


def _written(spans: str) -> Column:
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', array({kinds})[x.kind], x.start, x.end)), ',')")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets in every whole text, a row for each input row.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. ``spans``
    lists ``kind:start:end`` by start, the linked parts included; ``base_sha256``
    is the digest of that list without them. A null text counts as an empty
    one. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    count = [F.expr(f"CAST(size(filter(base, x -> x.kind = {k})) AS long)").alias(f"n_{KINDS[k]}") for k in range(3)]
    return with_spans(rows).select(
        "doc_id", *count, F.sha2(_written("base"), 256).alias("base_sha256"),
        _written("array_sort(concat(base, linked))").alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """All rows and columns as they are, but with ``mark`` in place of each secret; a null text stays null."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = with_spans(rows).select("row", "text", F.expr("array_sort(concat(base, linked))").alias("spans"))
    clean = F.expr(f"""
        aggregate(spans, named_struct('at', 0L, 'out', ''),
            (seen, x) -> IF(x.start < seen.at,
                named_struct('at', greatest(seen.at, x.end), 'out', seen.out),
                named_struct('at', x.end,
                    'out', concat(seen.out, substring(text, int(seen.at + 1), int(x.start - seen.at)), '{mark}'))),
            seen -> concat(seen.out, substring(text, int(seen.at + 1))))""")
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("row")[text_col])
    return spans.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Passwords, access keys and hex strings in all documents, with the parts that belong to them."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
