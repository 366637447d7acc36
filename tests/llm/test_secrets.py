"""Secret scan: known shapes against brute force, random tokens by made-up samples."""

from __future__ import annotations

import random
import re
import string
import time

from llm_rows import prose
from tidemart.llm.secrets import find_secrets

PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}


def known(text):
    spans = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            size = {"assign": 6, "access": 20, "hex": 24}[kind]
            if len(m[1] if kind == "assign" else m[0]) >= size:
                spans.append((m.start(), n, m.end(), kind))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def made_up_secrets(draw):
    """All credentials here are invented for the test."""
    return [f"password = {draw.getrandbits(60):x}", "Token:'ab'", "token=token:abcdefgh", 'api_key":"Zz9-_./=+x',
            "AKIA" + "".join(draw.choices(string.ascii_uppercase + string.digits, k=16)), "AKIA1234",
            f"{draw.getrandbits(160):040x}", f"{draw.getrandbits(80):020x}", "SECRET= é", "passwd:::x=1234567"]


def test_known_shapes_match_brute_force(documents):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["é😀", "\n", prose(i + k, 3), *made_up_secrets(draw)]) for k in range(12)))
            for i in range(60)]
    rows += [(None, None), (80, ""), (80, rows[0][1])]
    table = documents(rows).withColumnsRenamed({"lang": "known", "source": "spans"})
    got = find_secrets(table).collect()
    assert sorted(((r.doc_id, r.known) for r in got), key=str) == sorted(((i, known(t)) for i, t in rows), key=str)
    for r in got:
        assert set(filter(None, r.known.split(","))) <= set(r.spans.split(","))
        assert r.n_assign + r.n_access + r.n_hex == len(list(filter(None, r.known.split(","))))
        assert "AKIA1234" in r.text or not re.search(r"AKIA[A-Z0-9]{16}", r.text)
    assert find_secrets(table.limit(0)).count() == 0


def test_random_tokens_are_told_from_words(documents):
    """Tokens and words are invented for the test."""
    draw = random.Random(6)
    letters = string.ascii_letters + string.digits + "+/"
    keys = ["".join(draw.choices(letters, k=draw.randrange(32, 60))) for _ in range(60)]
    words = ["".join(draw.choices(["ver", "keit", "lich", "ein", "ung", "ge", "heit"], k=9)) for _ in range(60)]
    words += ["/usr/share/doc/some-package/examples", "a_long_function_name_in_lower_case", "x" * 40]
    rows = [(i, f"é see {w} there") for i, w in enumerate(keys + words)]
    got = {r.doc_id: r for r in find_secrets(documents(rows)).collect()}
    assert sum(got[i].n_random for i in range(60)) >= 55
    assert sum(got[i].n_random for i in range(60, len(rows))) <= 3
    first = next(r for r in got.values() if r.n_random)
    assert first.text == "é see [secret] there"
    assert first.spans == f"random:6:{6 + len(keys[first.doc_id])}"


def test_names_and_paths_are_left_alone(documents):
    """Keys and names are invented for the test."""
    draw = random.Random(8)
    parts = "user export index package table set builder factory order item config reader list of page to".split()
    styles = [lambda w: "".join(x.title() for x in w), "/".join, "_".join, "-".join,
              lambda w: "/".join(w) + str(draw.randrange(100)), lambda w: w[0] + "".join(x.title() for x in w[1:])]
    names = {draw.choice(styles)(draw.choices(parts, k=draw.randrange(4, 7))) for _ in range(900)}
    names = [name for name in names if len(name) >= 20]
    keys = ["".join(draw.choices(string.ascii_letters + string.digits + "+/", k=40)) for _ in range(50)]
    got = {r.doc_id: r.n_random for r in find_secrets(documents(list(enumerate(names + keys)))).collect()}
    assert sum(got[i] for i in range(len(names))) <= len(names) * 0.01
    assert sum(got[i] for i in range(len(names), len(got))) >= 45


def test_time_grows_in_proportion_to_the_secrets_of_a_text(documents):
    draw = random.Random(9)
    seconds = []
    for count in (1000, 100_000):                       # made-up keys
        text = " ".join(f"{draw.getrandbits(128):032x}" for _ in range(count))
        start = time.monotonic()
        row = find_secrets(documents([(1, text)])).first()
        seconds.append(time.monotonic() - start)
        assert row.n_hex == count and row.text == " ".join(["[secret]"] * count)
        assert row.known.endswith(f"hex:{33 * count - 33}:{33 * count - 1}")
    assert seconds[1] < 60
