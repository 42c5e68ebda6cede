"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress
import math
import re
import string
from collections import Counter

# The check letters of Spanish national IDs, and the letters that encode 10 to 35 in Taiwanese
# national IDs.
_SPANISH_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
_TAIWANESE_LETTERS = "ABCDEFGHJKLMNPQRSTUVXYWZIO"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def passes_luhn(text: str) -> bool:
    """Validate the Luhn payment card checksum, which doubles every second digit from the right."""
    digits = extract_digits(text)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_card_number(text: str) -> bool:
    return 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text)


def is_phone_number(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def is_ipv4_address(text: str) -> bool:
    """Check that no octet exceeds 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6_address(text: str) -> bool:
    """Check for a valid address with at least three groups, to exclude source code like `a::b`."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall("[^:]+", text)) >= 3


def is_iban(text: str) -> bool:
    """Validate per ISO 7064: moving the first four characters to the end must give 1 modulo 97."""
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_french_insurance_number(text: str) -> bool:
    """Check that the last two digits equal 97 minus the rest of the number modulo 97."""
    number, checksum = divmod(int(text.replace(" ", "")), 100)
    return checksum == 97 - number % 97


def is_routing_number(text: str) -> bool:
    """Validate the US ABA routing number checksum, which uses the weights 3, 7 and 1."""
    return (
        sum(
            weight * digit for weight, digit in zip((3, 7, 1) * 3, extract_digits(text))
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Check that no part is zero and that the area number is in an issued range."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_spanish_identity_number(text: str) -> bool:
    return _SPANISH_LETTERS[int(text[:8]) % 23] == text[-1]


def is_taiwanese_identity_number(text: str) -> bool:
    digits = [
        *divmod(10 + _TAIWANESE_LETTERS.index(text[0]), 10),
        *extract_digits(text),
    ]
    weights = (1, 9, 8, 7, 6, 5, 4, 3, 2, 1, 1)
    return sum(weight * digit for weight, digit in zip(weights, digits)) % 10 == 0


def looks_random(text: str) -> bool:
    """Check for both letters and digits, and at least three bits of entropy per character."""
    probabilities = [count / len(text) for count in Counter(text).values()]
    has_digits_and_letters = any(map(str.isdigit, text)) and any(map(str.isalpha, text))
    return has_digits_and_letters and -sum(p * math.log2(p) for p in probabilities) >= 3
