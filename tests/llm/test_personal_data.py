"""All identifiers below are made up for the tests."""

import hashlib
import re

from quarry.llm.jobs import find_personal_data
from quarry.llm.personal_data import disguised_spans, find_spans, luhn, mask, personal_data, plain_spans

CARD = "4111 1111 1111 1111"


def by_pattern(text):
    """The plain spans by direct use of the four patterns."""
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return {k: [m.span() for m in re.finditer(p, text) if ok(m.group())] for k, (p, ok) in rules.items()}


def test_plain_spans_equal_the_patterns():
    texts = ["", "a@b", "x.y@m.example.com, z@q.example@r.example.org", "@a.b@c.d e@f.g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4",
             f"card {CARD}, again 4111-1111-1111-1112", "+1 (017) 555-7713 and +123 +1 2 3 4 5 6 7 8-", "9" * 40 + "." + "1" * 5,
             "é 10.0.0.1é a.b-c%d+e@x-y.z.w.", "1..2.3.4 .1.2.3.4. 1.2.3 4.5.6.7", "+1-+12345678 (9)"]
    for text in texts:
        assert plain_spans(text) == by_pattern(text), text


def test_disguised_identifiers_map_to_source_offsets():
    cases = {
        "write to jane [at] mail [dot] example [dot] com today": ("email", "jane [at] mail [dot] example [dot] com"),
        "mail jane at example dot com now": ("email", "jane at example dot com"),
        "é jаne@exаmple.com": ("email", "jаne@exаmple.com"),
        "call plus one five five five zero one two three four now": ("phone", "plus one five five five zero one two three four"),
        "ip １０.0.0.1 ok": ("ip", "１０.0.0.1"),
        "4111 1111 one one one one 1111": ("card", "4111 1111 one one one one 1111"),
    }
    for text, (kind, part) in cases.items():
        start = text.index(part)
        assert disguised_spans(text, plain_spans(text)).get(kind) == [(start, start + len(part))], text


def test_mixed_disguises_of_addresses():
    for address in ["jane [at] example dot com", "jane at example [dot] com", "jane@example dot com", "jane at example dot pl",
                    "jane (at) mail.example dot co [dot] uk", "jane dot doe at mail dot example.com", "jane at example dot museum"]:
        assert mask(f"Write to {address}, please") == "Write to [EMAIL], please", address
    assert mask("host 10 dot 0 dot 0 dot 1 is up") == "host [IP] is up"


def test_disguises_need_nothing_else_in_the_text():
    for part, kind in {"jane {at} example.com": "email", "jane <at> example.com": "email", "+1 555 seven 123": "phone",
                       "+one.five.five.five.zero.one.two.three": "phone", "plus 1 555 123 4567": "phone"}.items():
        for rest in ("", " dot [x] (y) one two "):
            found = [s for s in find_spans(f"{part};{rest}")[1] if s[1] < len(part)]
            assert found == [(kind, 0, len(part))], (part, rest)


def test_sentences_about_dots_stay():
    for text in ["Look at the dot in the middle.", "Look at example.com now", "Aim at a dot on it", "a dot b and c at d"]:
        assert mask(text) == text


def test_ordinary_text_stays_clean():
    for text in ["Look at the dot on page one of two.", "one two three four", "Привет, мир", "meet at noon", None, ""]:
        assert find_spans(text) == ([], [])


def test_masking_keeps_the_rest():
    assert mask("a b@c.example d 10.0.0.1.") == "a [EMAIL] d [IP]."
    assert mask(None) is None and mask("") == ""


def test_table_with_odd_rows(spark):
    rows = [(1, "a b@c.example", 5), (2, None, None), (2, None, None), (3, "", 1), (4, "x" * 300_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {(r.doc_id, len(r.spans)) for r in personal_data(df).collect()}
    assert got == {(1, 1), (2, 0), (3, 0), (4, 0)}
    assert personal_data(df).count() == 5
    assert personal_data(df.limit(0)).count() == 0


def test_digest_of_documents(spark, tmp_path):
    texts = {1: "x a@b.example 10.0.0.1", 2: "jane [at] b [dot] example", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in find_personal_data(spark, str(tmp_path)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].spans) == (1, 1, 0, "email:2:13,ip:14:22")
    assert got[1].base_sha256 == hashlib.sha256(b"email:2:13,ip:14:22").hexdigest()
    assert (got[2].n_email, got[2].spans, got[3].spans) == (0, "email:0:25", "")
    assert got[2].base_sha256 == got[3].base_sha256 == hashlib.sha256(b"").hexdigest()
