"""Channel name slots of a directory response, found by a document-order walk.

A directory body is *parsable* when it is one complete JSON document.  Its
*name slots* are every value of a ``name`` key found at any depth inside the
value of any ``channel`` key (itself at any depth), in document order.  A
``team`` object inside a channel contributes its own ``name`` where it
appears, and ``featured`` entries count where they appear.

Spark's JSON and variant functions either need a known shape or re-order
object keys, and its parser accepts trailing text after a document, so this
small walk runs in Python, one Arrow batch of bodies at a time.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd

MISSING_BODY = "missing_body"
MALFORMED_BODY = "malformed_body"
OK = "ok"


class _Object(list):
    """A JSON object as its ordered list of (key, value) pairs."""


class _Text(str):
    """JSON text that is written as it stands."""


class _Number(_Text):
    """A JSON number kept as the text it was written with."""


_SPACE = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"true|false|null|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_CONSTANTS = {"true": True, "false": False, "null": None}


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse_document(body: str):
    """Parse one complete JSON document, keeping key order and number text."""
    try:
        return json.loads(body, object_pairs_hook=_Object, parse_int=_Number,
                          parse_float=_Number, parse_constant=_reject_constant)
    except RecursionError:
        return parse_nested(body)


def parse_nested(body: str):
    """The same for documents of any depth: open objects and arrays wait on a list."""
    def skip(at: int) -> int:
        return _SPACE.match(body, at).end()

    def read_key(at: int) -> tuple[str, int]:
        at = skip(at)
        if body[at:at + 1] != '"':
            raise ValueError(f"no key at {at}")
        key, at = scanstring(body, at + 1, True)
        at = skip(at)
        if body[at:at + 1] != ":":
            raise ValueError(f"no colon at {at}")
        return key, at + 1

    waiting: list[list] = []  # each with the key that its next value belongs to
    at = 0
    while True:
        at = skip(at)
        sign = body[at:at + 1]
        if sign in ("{", "["):
            value = _Object() if sign == "{" else []
            at = skip(at + 1)
            if body[at:at + 1] != ("}" if sign == "{" else "]"):
                key, at = read_key(at) if sign == "{" else (None, at)
                waiting.append([value, key])
                continue
            at += 1
        elif sign == '"':
            value, at = scanstring(body, at + 1, True)
        else:
            found = _SCALAR.match(body, at)
            if not found:
                raise ValueError(f"no value at {at}")
            value, at = _CONSTANTS.get(found[0], _Number(found[0])), found.end()
        while True:
            at = skip(at)
            if not waiting:
                if at < len(body):
                    raise ValueError(f"text after the document at {at}")
                return value
            node, key = waiting[-1]
            is_object = isinstance(node, _Object)
            node.append((key, value) if is_object else value)
            sign, at = body[at:at + 1], at + 1
            if sign == ",":
                if is_object:
                    waiting[-1][1], at = read_key(at)
                break
            if sign != ("}" if is_object else "]"):
                raise ValueError(f"not closed at {at - 1}")
            value = waiting.pop()[0]


def json_text(value) -> str:
    """Compact JSON text of a parsed value, keys in document order."""
    out, rest = [], [value]
    while rest:
        node = rest.pop()
        if isinstance(node, _Text):
            out.append(node)
        elif isinstance(node, list):
            is_object = isinstance(node, _Object)
            parts = [_Text("{" if is_object else "[")]
            for i, item in enumerate(node):
                key, item = (json.dumps(item[0], ensure_ascii=False) + ":", item[1]) if is_object else ("", item)
                parts += [_Text("," * (i > 0) + key), item]
            rest.extend(reversed([*parts, _Text("}" if is_object else "]")]))
        else:
            out.append(json.dumps(node, ensure_ascii=False))
    return "".join(out)


def name_slots(doc) -> list[tuple[str | None, bool, str]]:
    """``(name, is_string, json)`` for every name slot, in document order.

    ``name`` is the string for a JSON string, NULL for JSON null and the JSON
    text otherwise; ``json`` is always the JSON text.
    """
    out: list[tuple[str | None, bool, str]] = []
    # Pre-order walk: a (key, value) pair is reported before anything inside
    # its value and before the pairs that follow it.
    stack: list[tuple[str | None, object, bool]] = [(None, doc, False)]
    while stack:
        key, node, in_channel = stack.pop()
        if key is not None and in_channel and key == "name":
            out.append(_slot(node))
        inside = in_channel or key == "channel"
        if isinstance(node, _Object):
            stack.extend((k, v, inside) for k, v in reversed(node))
        elif isinstance(node, list):
            stack.extend((None, v, inside) for v in reversed(node))
    return out


def listed_names(doc) -> list[tuple[str | None, bool, str]]:
    """Slots for ``channel.name`` of each element of the top-level ``streams`` array.

    Missing and null names take no place.  Of a repeated key the last value counts.
    """
    streams = _member(doc, "streams")
    if not isinstance(streams, list) or isinstance(streams, _Object):
        return []
    names = (_member(_member(stream, "channel"), "name") for stream in streams)
    return [_slot(name) for name in names if name is not None]


def listed_streams(doc) -> list[tuple[str, str | None, int | None]]:
    """``(name, game, viewers)`` of each element of the top-level ``streams`` array with a string as its name.

    The game is NULL unless it is a string, and the viewers unless they are a whole number.
    """
    streams = _member(doc, "streams")
    out = []
    for stream in streams if isinstance(streams, list) and not isinstance(streams, _Object) else []:
        name, game, viewers = _member(_member(stream, "channel"), "name"), _member(stream, "game"), _member(
            stream, "viewers")
        if _is_string(name):
            whole = isinstance(viewers, _Number) and re.fullmatch(r"-?[0-9]{1,18}", viewers)
            out.append((_clean(name), _clean(game) if _is_string(game) else None, int(viewers) if whole else None))
    return out


def _is_string(value) -> bool:
    return isinstance(value, str) and not isinstance(value, _Text)


def _member(node, key: str):
    found = [v for k, v in node if k == key] if isinstance(node, _Object) else []
    return found[-1] if found else None


def _slot(value) -> tuple[str | None, bool, str]:
    text = json_text(value)
    if value is None:
        return None, False, text
    if _is_string(value):
        return _clean(value), True, text
    return text, False, text


def _clean(s: str) -> str:
    # Lone surrogates from \\u escapes cannot be stored as UTF-8.
    return s.encode("utf-8", "surrogatepass").decode("utf-8", "replace")


def directory_slots(bodies: pd.Series, find=name_slots) -> pd.DataFrame:
    """Vectorised over a batch of bodies: ``status`` and the list of ``slots`` that ``find`` gives."""
    statuses, slots = [], []
    for body in bodies:
        if body is None:
            statuses.append(MISSING_BODY)
            slots.append([])
            continue
        try:
            doc = parse_document(body)
        except ValueError:
            statuses.append(MALFORMED_BODY)
            slots.append([])
            continue
        statuses.append(OK)
        slots.append([{"name": n, "is_string": s, "json": _clean(j)} for n, s, j in find(doc)])
    return pd.DataFrame({"status": statuses, "slots": slots})


def stream_lists(bodies: pd.Series) -> pd.Series:
    """The listed streams of each body; none for a missing or malformed one."""
    found = []
    for body in bodies:
        try:
            streams = [] if body is None else listed_streams(parse_document(body))
        except ValueError:
            streams = []
        found.append([{"name": n, "game": g, "viewers": v} for n, g, v in streams])
    return pd.Series(found)
