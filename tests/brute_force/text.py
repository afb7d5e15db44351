"""Extract templates and header fields from individual log lines."""

import re
from datetime import datetime
from functools import reduce

HEX_DIGIT = "[0-9a-fA-F]"
UUID = f"{HEX_DIGIT}{{8}}-{HEX_DIGIT}{{4}}-[1-5]{HEX_DIGIT}{{3}}-[89abAB]{HEX_DIGIT}{{3}}-{HEX_DIGIT}{{12}}"

# Mask name -> (regex pattern, replacement).
MASKS = {
    "any uuid": (UUID, "<UUID>"),
    "uuid": (rf"\b{UUID}\b", "<UUID>"),
    "ip": (r"\b(\d{1,3}\.){3}\d{1,3}\b", "<IP>"),
    "port": (r"(?i)\bport\s+\d+\b", "port <NUM>"),
    "path": (r"(?a)/[^\s:]+|[A-Za-z]:\\\S+", "<PATH>"),
    "hex": (rf"\b(0x{HEX_DIGIT}+|{HEX_DIGIT}{{8,}})\b", "<HEX>"),
    "number": (r"(?<![A-Za-z])\d{3,}(?![A-Za-z])", "<NUM>"),
    "spaces": (r"\s+", " "),
    "quotes": ("[`'\"]", ""),
    "tags": (r"<[^>]+>", "<NUM>"),
}
ALLOWED_TAGS = {
    f"<{name}>" for name in "IP NUM UUID PATH HEX DATE TIME MS HOST".split()
}
LEVELS = "TRACE DEBUG INFO WARN WARNING ERROR FATAL CRITICAL".split()
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
TIME_PATTERN = r"\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"


def masked(text, *names):
    return reduce(lambda result, name: re.sub(*MASKS[name], result), names, text)


def baseline(message):
    return masked(message, "uuid", "ip", "port", "path", "hex", "number")


def to_light_template(message):
    return masked(message, "any uuid", "ip", "number")


def repaired(template):
    return masked(template.strip(), "spaces", "ip", "any uuid", "number", "quotes")


def tags(template):
    return re.findall(MASKS["tags"][0], template)


def corrected(template):
    return (
        template
        if ALLOWED_TAGS.issuperset(tags(template))
        else masked(template, "tags")
    )


def to_weak_template(message):
    return corrected(repaired(to_light_template(message)))


def split_timestamp(raw):
    """Split a line into its bracketed timestamp prefix (empty if absent) and the remainder."""
    prefix, bracket, rest = raw[1:].partition("]")
    return (
        (prefix, rest)
        if raw[:1] == "[" and bracket and "\n" not in prefix
        else ("", raw)
    )


def model_template(raw):
    return to_weak_template(split_timestamp(raw.strip())[1].strip()).strip()


def build_datetime(*fields, fraction=None):
    try:
        return datetime(*map(int, fields), int((fraction or "").ljust(6, "0")))
    except ValueError:
        return None


def event_time(timestamp):
    match = re.fullmatch(
        r"(?a)(\d{4})-(\d\d)-(\d\d)[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?", timestamp
    )
    return match and build_datetime(*match.groups()[:6], fraction=match[7])


def header_time(line, year=2024):
    offsets = [line.index(sep) for sep in ("] ", " - ", ": ", "  ") if sep in line[:40]]
    prefix = line[: offsets[0]].strip() if offsets else ""
    if match := re.match("([0-9]{2})" * 3 + r"\s+" + "([0-9]{2})" * 3, prefix):
        return build_datetime(
            int(match[1]) + (1900 if match[1] >= "69" else 2000), *match.groups()[1:]
        )
    date_pattern = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    if match := re.fullmatch(
        date_pattern + TIME_PATTERN + "(?:,([0-9]{1,6}))?", prefix
    ):
        return build_datetime(*match.groups()[:6], fraction=match[7])
    match = re.fullmatch(r"([A-Za-z]{3})\s+([0-9]{1,2})" + TIME_PATTERN, prefix)
    if match and match[1].lower() in MONTHS:
        return build_datetime(
            year, MONTHS.index(match[1].lower()) + 1, *match.groups()[1:]
        )
    return None


def level(line):
    words = set(re.findall(r"\w+", line))
    return next((name for name in LEVELS if name in words), None)


def normal_level(line):
    return {"WARNING": "WARN", "CRITICAL": "FATAL"}.get(level(line), level(line))


def component(line):
    name_pattern = r"([A-Za-z_][\w.-]{2,})"
    matches = (
        re.search(pattern, line)
        for pattern in (name_pattern + r"(\[\d+\])?:", rf"\b{name_pattern}\b")
    )
    return next((match[1] for match in matches if match), None)
