"""Rule-based text queries over canonical tickets: topic, replacement signal, low-information
notes and the classification flags of refund tickets.

The rules themselves live in :mod:`refundlens.functions.text`; here they are applied to the
canonical rows.  The cross-check SQL below is generated from the same rule tables.
"""
from pyspark.sql import DataFrame

from refundlens.functions.text import (ALLOWED_CODES, SIGNAL_RULES, TOPIC_RULES, low_info, replacement_signal,
                                       topic_parts)
from refundlens.plans.canonical import CANONICAL_SQL_CTE, with_text_flags


def infer_topic(canon: DataFrame) -> DataFrame:
    topic, source = topic_parts("agent_notes", "customer_message")
    return canon.select("ticket_id", topic.alias("ai_topic"), source.alias("ai_topic_source"))


def replacement_signals(canon: DataFrame) -> DataFrame:
    return canon.select("ticket_id", replacement_signal("agent_notes").alias("ai_replacement_signal"))


def low_info_notes(canon: DataFrame) -> DataFrame:
    return canon.select("ticket_id", low_info("agent_notes").alias("ai_low_info_note"))


def classify_refunds(canon: DataFrame) -> DataFrame:
    """Canonical refund tickets with every rule flag attached."""
    return with_text_flags(canon.where("has_refund"), refunds_only=False)


# Cross-check SQL (DuckDB / RE2), generated from the same rule tables.  RE2 has no (?U): word
# boundaries are ASCII there, and the low-information pattern spells Unicode classes out.
_WS_SQL = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _norm_sql(c: str) -> str:
    return f"lower(trim(regexp_replace(COALESCE({c}, ''), {_q(_WS_SQL)}, ' ', 'g')))"


def _first_rule_sql(col: str, rules) -> str:
    return "CASE " + " ".join(f"WHEN regexp_matches({col}, {_q('(?i)' + p)}) THEN {_q(n)}" for n, p in rules) + " END"


def text_sql(select: str) -> str:
    """SQL over canonical rows with normalised note ``nn`` and message ``mm``."""
    return ("WITH " + CANONICAL_SQL_CTE + f""",
n AS (SELECT *, {_norm_sql('agent_notes')} AS nn, {_norm_sql('customer_message')} AS mm FROM canon),
r AS (SELECT *, {_first_rule_sql('nn', TOPIC_RULES)} AS t_notes, {_first_rule_sql('mm', TOPIC_RULES)} AS t_msg,
             COALESCE({_first_rule_sql('nn', SIGNAL_RULES)}, 'none') AS signal FROM n)
""" + select)


LOW_INFO_SQL_PATTERN = (r"^[^\pL\pN_]*(cx ok|done|see prev|-|ok|noted|closed|resolved|\(sop [\p{Nd}.]+\))?"
                        r"[^\pL\pN_]*(\(sop [\p{Nd}.]+\))?[^\pL\pN_]*$")

INFER_TOPIC_SQL = text_sql("""SELECT ticket_id, COALESCE(t_notes, t_msg, 'unknown') AS ai_topic,
  CASE WHEN t_notes IS NOT NULL THEN 'notes' WHEN t_msg IS NOT NULL THEN 'message' ELSE 'none' END AS ai_topic_source
FROM r""")

REPLACEMENT_SIGNAL_SQL = text_sql("SELECT ticket_id, signal AS ai_replacement_signal FROM r")

LOW_INFO_NOTES_SQL = text_sql(f"SELECT ticket_id, regexp_matches(nn, {_q('(?i)' + LOW_INFO_SQL_PATTERN)}) AS ai_low_info_note FROM r")

_ALLOWED_SQL = "CASE COALESCE(t_notes, t_msg, 'unknown') " + " ".join(
    f"WHEN {_q(t)} THEN [{', '.join(_q(c) for c in sorted(codes))}]" for t, codes in ALLOWED_CODES.items()) + " END"

CLASSIFY_TICKETS_SQL = text_sql(f""",
k AS (SELECT *, COALESCE(t_notes, t_msg, 'unknown') AS topic, {_ALLOWED_SQL} AS allowed FROM r WHERE amount_raw IS NOT NULL),
f AS (SELECT *, topic <> 'unknown' AS known, COALESCE(list_contains(allowed, refund_reason_code), false) AS ok FROM k)
SELECT ticket_id, topic AS ai_topic, COALESCE(array_to_string(allowed, '|'), '') AS ai_suggested_codes,
  CASE WHEN known THEN ok END AS ai_code_matches_text,
  COALESCE(refund_reason_code = 'GW-OTHER', false) AND known AND topic <> 'goodwill' AS ai_gw_specific_reason,
  known AND COALESCE(refund_reason_code <> 'GW-OTHER', true) AND NOT ok AS ai_code_mismatch,
  (COALESCE(refund_reason_code = 'GW-OTHER', false) AND known AND topic <> 'goodwill')
    OR (known AND COALESCE(refund_reason_code <> 'GW-OTHER', true) AND NOT ok)
    OR signal = 'both_remedies_stated' AS ai_needs_review
FROM f""")
