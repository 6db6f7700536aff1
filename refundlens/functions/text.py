"""Rule-based reading of ticket free text, as Spark column expressions.

All rules run inside the JVM as ``rlike`` / ``regexp_*`` on literal patterns,
so each pattern is compiled once per task and whole-stage code generation is
kept; there is no Python in the per-row path.

Patterns use Java regex with ``(?iU)``: case-insensitive, and ``\\w``, ``\\b``,
``\\d`` and ``\\s`` are Unicode-aware, as the rules were written for.
"""
from pyspark.sql import Column
from pyspark.sql import functions as F

from refundlens import config
from refundlens.functions.parsing import col_of

FLAGS = "(?iU)"

# Every character Python's str.isspace() accepts; runs of them collapse to one blank.
WHITESPACE_RUN = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"

# Topic rules in priority order: (topic, pattern).  Matched against normalised text.
TOPIC_RULES = [
    ("dup_payment", r"duplicate (payment|txn|charge)|double charge|charged (two|twice)|two entries|payment debited|amount deducted|deducted without|failed payment|utr|\bpg\b.*(txn|dashboard)|card charged"),
    ("cancel", r"cancel|don'?t ship|ordered (by mistake|the wrong)"),
    ("price_adj", r"coupon|discount|promo|price (drop|match|adj)|cart (says|eligib)|20% off|invoice shows"),
    ("return_qc", r"reverse (pickup|pkp|pkup) (pending|not|missed)|qc status|refund (not|nt) (received|rcvd)|refund (was )?promised|money (hasn'?t|has not) come|amount is nowhere|return was accepted|rf(u)?nd delay|rfd status|refund delay|(pickup|pkp) (missed|awb|not done|pending|missed|reschedul)|return(ed)? (received|qc)|rfnd not credited|refund not credited|refund pending|refund status|rfnd status|re-?raised pickup|nobody came for|pickup today|no one showed"),
    ("damaged_wrong", r"damaged|transit damage|dent|crack|crushed|wrong (variant|item|product|colou?r)|different colou?r|incorrect product|different (thing|product)|doa\b|dead on arrival|got something else|kicked|not the item"),
    ("lost_transit", r"not (delivered|received|rcvd)|shipment not|undelivered|\brto\b|\bawb\b|courier|dlvry delayed|ord not delivered|nothing in hand|haven'?t received my order|missing parcel|lost in transit"),
    ("warranty", r"warranty|\brma\b|repair|esc(alated)? to wty"),
    ("goodwill", r"goodwill|one-time gesture|as a gesture|courtesy"),
]

# Recorded reason codes acceptable for each inferred topic.
ALLOWED_CODES = {
    "dup_payment": ("DUP-PAYMENT",),
    "cancel": ("CANCEL",),
    "price_adj": ("PRICE-ADJ",),
    "lost_transit": ("LOST-TRANSIT",),
    "damaged_wrong": ("DOA-REPL", "LOST-TRANSIT"),
    "return_qc": ("RETURN-QC-OK",),
    "warranty": ("WTY-BUYBACK", "DOA-REPL"),
    "goodwill": ("GW-OTHER",),
}

# A note with no information: punctuation, a stock word or a procedure tag.
LOW_INFO = r"^\W*(cx ok|done|see prev|-|ok|noted|closed|resolved|\(sop [\d.]+\))?\W*(\(sop [\d.]+\))?\W*$"

# Replacement signals, checked in this order: declined, both remedies, mentioned.
NO_REPLACEMENT = (r"(replacement|rplc) (request )?(was )?(rejected|declined|not applicable)|"
                  r"cx preferred (refund|rfnd)|cx opted for (refund|rfnd)|explained policy, refund only|"
                  r"(replacement|rplc) was offered earlier|offered (replacement|rplc)|refund only|"
                  r"(replacement|rplc) not applicable|declined by cx|refund issued instead|(refund|rfnd) only")
BOTH_REMEDIES = (r"also sending a new|fresh (pair|unit) shipped|new set|new piece dispatched|fr (&|and) raised rma|\bboth\b|refund (\+|&|and) (replacement|rplc)|rfnd (\+|&|and) (replacement|rplc)|"
                 r"(refund|rfnd|refunded).{0,20}(and )?also (raised|shipped|sent|dispatched).{0,15}(replacement|rplc)?|"
                 r"new unit also|new unit (sent|going out)|(replacement|rplc) unit also|"
                 r"released the money as well|(replacement|rplc) dispatched as goodwill|"
                 r"dispatched a new one|one-time gesture")
REPLACEMENT_MENTION = r"replacement|rplc|new unit|new one|reship|re-ship"

SIGNAL_RULES = [
    ("declined_or_not_given", NO_REPLACEMENT),
    ("both_remedies_stated", BOTH_REMEDIES),
    ("replacement_mentioned", REPLACEMENT_MENTION),
]

# Rupee amounts typed in a note: 2 to 6 digits after "rs", "rs." or "(".
NOTE_AMOUNT = r"(?:rs\.?\s*|\()(\d{2,6})\)?"


def normalise(c) -> Column:
    """Null to '', white-space runs to one blank, trimmed, lower-cased."""
    c = F.coalesce(col_of(c), F.lit(""))
    return F.lower(F.trim(F.regexp_replace(c, WHITESPACE_RUN, " ")))


def first_rule(text: Column, rules) -> Column:
    """Name of the first rule whose pattern occurs in ``text``, else null."""
    expr = None
    for name, pattern in rules:
        cond = text.rlike(FLAGS + pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def topic_parts(notes, message):
    """(topic, source) columns: all rules on the note first, then on the message."""
    on_notes = first_rule(normalise(notes), TOPIC_RULES)
    on_message = first_rule(normalise(message), TOPIC_RULES)
    topic = F.coalesce(on_notes, on_message, F.lit("unknown"))
    source = (F.when(on_notes.isNotNull(), F.lit("notes"))
              .when(on_message.isNotNull(), F.lit("message"))
              .otherwise(F.lit("none")))
    return topic, source


def replacement_signal(notes) -> Column:
    return F.coalesce(first_rule(normalise(notes), SIGNAL_RULES), F.lit("none"))


def mentions_replacement(text) -> Column:
    return normalise(text).rlike(FLAGS + REPLACEMENT_MENTION)


def low_info(notes) -> Column:
    return normalise(notes).rlike(FLAGS + LOW_INFO)


def allowed_codes(topic) -> Column:
    """Sorted array of acceptable codes for a topic; null for an unknown topic."""
    t = col_of(topic)
    expr = None
    for name, codes in ALLOWED_CODES.items():
        arr = F.array(*[F.lit(c) for c in sorted(codes)])
        expr = F.when(t == name, arr) if expr is None else expr.when(t == name, arr)
    return expr


def classification_columns(topic, signal, code) -> dict:
    """The rule flags that compare the inferred topic with the recorded reason code."""
    topic, signal, code = col_of(topic), col_of(signal), col_of(code)
    allowed = allowed_codes(topic)
    known = topic != F.lit("unknown")
    ok = F.coalesce(F.array_contains(allowed, code), F.lit(False))
    gw_specific = (F.coalesce(code == F.lit(config.CATCH_ALL_CODE), F.lit(False))
                   & known & (topic != F.lit("goodwill")))
    mismatch = known & F.coalesce(code != F.lit(config.CATCH_ALL_CODE), F.lit(True)) & ~ok
    return {
        "ai_suggested_codes": F.coalesce(F.array_join(allowed, "|"), F.lit("")),
        "ai_code_matches_text": F.when(known, ok),
        "ai_gw_specific_reason": gw_specific,
        "ai_code_mismatch": mismatch,
        "ai_needs_review": gw_specific | mismatch | (signal == F.lit("both_remedies_stated")),
    }


def note_amounts(notes) -> Column:
    """Array of the integer amounts typed in a raw note (empty for null notes)."""
    found = F.regexp_extract_all(F.coalesce(col_of(notes), F.lit("")), F.lit(FLAGS + NOTE_AMOUNT), 1)
    return F.transform(found, lambda x: x.try_cast("int"))

