"""A plain-Python statement of the snapshot gate, used to check the Spark version row by row."""

import json


def _strict(text):
    def reject(token):
        raise ValueError(token)

    try:
        return True, json.loads(text, parse_constant=reject)
    except (ValueError, RecursionError):
        return False, None


def _blank(line: str) -> bool:
    return line.strip(" \t\r") == ""


def _facts(layout: str, content: bytes):
    """(valid_json, records, nonempty, has_key) of a document's bytes, whatever its size."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return False, None, False, False
    if layout == "array":
        ok, value = _strict(text)
        if not ok:
            return False, None, False, False
        if not isinstance(value, list):
            return True, None, False, False
        has_key = bool(value) and isinstance(value[0], dict) and "puuid" in value[0]
        return True, len(value), bool(value), has_key
    lines = [line for line in text.split("\n") if not _blank(line)]
    parsed = [_strict(line) for line in lines]
    if not all(ok for ok, _ in parsed):
        return False, None, False, False
    has_key = all(isinstance(v, dict) and "puuid" in v for _, v in parsed)
    return True, len(lines), bool(lines), has_key


def judge(layout: str, content, min_bytes: int = 10):
    """(length, records, failed_check) for one expected document; ``content`` is None when absent."""
    if content is None:
        return None, None, "exists"
    valid, records, nonempty, has_key = _facts(layout, content)
    if len(content) == 0:
        failed = "exists"
    elif len(content) < min_bytes:
        failed = "min_size"
    elif not valid:
        failed = "valid_json"
    elif not nonempty:
        failed = "nonempty_array"
    elif not has_key:
        failed = "first_record_key"
    else:
        failed = None
    return len(content), records, failed


def records_of(layout: str, content: bytes) -> list:
    """The raw records of a passing document, as tuples in the record column order."""
    text = content.decode("utf-8")
    if layout == "array":
        values = json.loads(text)
    else:
        values = [json.loads(line) for line in text.split("\n") if not _blank(line)]
    keys = ("tier", "summonerName", "puuid", "leaguePoints", "rank", "wins", "losses")
    return [tuple(v.get(k) for k in keys) for v in values]
