"""Credential spans against the plain patterns, learnt formats and redaction. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from ledgerlake.llm import secrets
from llm.made import landed, made_documents, odd_texts

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets if s.kind != "format"] == plain(texts[r.doc_id])
    return {r.doc_id: r.secrets for r in rows}


def test_fixed_patterns(spark):
    made = ["é PassWord: 'abcdef' apikey=12345 api_key = \"A+b/c_d.e=-\" x", "AKIA" + "A1" * 8 + " AKIA" + "A1" * 7, "0123456789abcdef" * 2 + "g",
            "toKen=abcdefg ſecret=abcdefg", "token=token=abcdef"]
    check(made_documents(spark, odd_texts() + made).withColumnRenamed("lang", "secrets"))
    check(landed(spark, "documents"))
    assert check(made_documents(spark, [])) == {}


def test_learnt_format_and_redaction(spark):
    rng = random.Random(2)
    key = lambda: "zq-" + "".join(rng.choice("ABCDEFGH23456789") for _ in range(30))
    other = key()
    docs = made_documents(spark, [f"é secret = {key()} end" for _ in range(60)] + [f"use {other} now", "an-ordinary-long-phrase-of-2-words"])
    found = check(docs)
    assert [(s.kind, s.start, s.end) for s in found[60]] == [("format", 4, 4 + len(other))] and not found[61]
    texts = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert texts[0] == "é [secret] end" and texts[60] == "use [secret] now" and texts[61] == "an-ordinary-long-phrase-of-2-words"
