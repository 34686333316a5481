"""Synthetic test records with only the relevant fields populated."""

from tablecraft.plans.sensors import CONSENT_COLUMN

# 2024-12-30 00:00:00 UTC, a Monday.
MONDAY_MS = 1_735_516_800_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

SONG = {
    "song_id": "S1",
    "title": "Blue",
    "artist_id": "A1",
    "artist_name": "Ash",
    "duration": 233.2,
}


def make_registration(email, ts, consent=None, serial=None) -> dict:
    return {
        "email": email,
        "registration_date": ts,
        CONSENT_COLUMN: consent,
        "serial_number": serial,
    }


# An opt-out with one quoted and one unparseable number, a later opt-in by the same customer,
# another customer's opt-in, and a truncated JSON line.
MISTYPED_OPT_OUT_RECORDS = [
    {**make_registration("refused", "1"), "last_update_date": "n/a"},
    make_registration("refused", 2, consent=2),
    make_registration("willing", 1, consent="1"),
    '{"email": "cut sho',
]


def play(**overrides) -> dict:
    """Build a play event for ``SONG``, applying any field overrides."""
    song_fields = {"song": "Blue", "artist": "Ash", "song_length": 232.5}
    return {
        "page": "NextSong",
        "user_id": "7",
        "session_id": 1,
        "ts": MONDAY_MS,
        **song_fields,
        **overrides,
    }


def rename_to_source_fields(record: dict, field_mapping: dict[str, str]) -> dict:
    """Return a copy of the record with its keys mapped to the source field names."""
    return {field_mapping.get(name, name): value for name, value in record.items()}
