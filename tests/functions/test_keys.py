from datetime import datetime
from hashlib import md5

from tablecraft.functions import keys
from tests.support import collect_rows


def test_numeric_id_accepts_only_ascii_digits(table):
    cases = {
        "7": 7,
        "007": 7,
        "9" * 18: int("9" * 18),
        "9" * 19: None,
        "": None,
        " 7": None,
    }
    cases |= {"7\n": None, "-7": None, "\N{ARABIC-INDIC DIGIT SEVEN}": None, None: None}
    ids = table("t string", *([text] for text in cases)).select(keys.numeric_id("t"))
    assert [row[0] for row in collect_rows(ids)] == list(cases.values())


def test_surrogate_key_is_null_if_any_input_is_null(table):
    timestamp = datetime(2024, 3, 10, 2, 30)
    df = table(
        "session bigint, t timestamp_ntz",
        (12, timestamp),
        (None, timestamp),
        (12, None),
    )
    expected = md5(b"122024-03-10 02:30:00").hexdigest()
    assert collect_rows(df.select(keys.surrogate_key("session", "t"))) == [
        (expected,),
        (None,),
        (None,),
    ]


def test_hash_fraction_joins_seed_and_keys_with_colons(table):
    df = table("id bigint, d date", (5, datetime(2024, 1, 2).date()))
    expected = int(md5(b"42:5:2024-01-02").hexdigest()[:8], 16) / 2**32
    assert collect_rows(df.select(keys.hash_fraction(42, ["id", "d"]))) == [(expected,)]
