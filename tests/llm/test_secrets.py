"""Secret scanning on credentials and texts made up for the test."""

import random
import re

from marketsnap.llm import secrets

PROSE = "the parser reads each configuration value and hands it to the session manager before the next request begins "


def made_up_key(seed, n, letters="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
    return "".join(random.Random(seed).choices(letters, k=n))


def plain_spans(text):
    """The known forms, read character run by character run."""
    found = []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) > 5:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
        found += [(m.start(), kind, f"{['', 'access', 'hex'][kind]}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(span for *_, span in sorted(found))


def test_known_forms_equal_a_plain_reading(spark):
    hexes = "0123456789abcdef"
    texts = [None, "", "é🙂 token = 'abc+/=._-x' secret=token:abcdefgh", "API_KEY:\t12345678 apikey:12345", 'PassWord"  :  "hunter2hunter2"',
             f"AKIA{made_up_key(1, 16, 'ABCDEFG0123')} AKIAAKIA12 {made_up_key(2, 24, hexes)}{made_up_key(3, 23, hexes)} {made_up_key(4, 23, hexes)}",
             f"token={made_up_key(5, 40, hexes)}", "tokſen ſecret=abcdefgh", PROSE * 3000 + "secret: abcdefg"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id int, text string, secrets string")
    rows = {r["doc_id"]: r for r in secrets.scan(docs, b"").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        known = [s for s in rows[i]["secrets"] if s["kind"] != "novel"]
        assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in known) == plain_spans(text or "")


def test_only_strings_that_nothing_explains_are_added(spark):
    key, name = made_up_key(7, 32), "session_manager_configuration_value2"
    texts = [f"{PROSE}the bearer {key} was used", f"{PROSE}the bearer {name} was used", f"{PROSE}the colour {key} was used",
             f"{PROSE}{key} again, the bearer {key} was used"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, *[PROSE + "secret"] * 3])], "doc_id int, text string")
    dictionary = secrets.identifier_dictionary(docs)
    assert b"configuration" in dictionary and key.encode() not in dictionary
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secrets.scan(docs, dictionary).collect()}
    at = len(PROSE) + 11
    assert rows == {0: [("novel", at, at + 32)]} | {i: [] for i in range(1, 7)}
    assert secrets.scan(docs.limit(0), secrets.identifier_dictionary(docs.limit(0))).count() == 0
