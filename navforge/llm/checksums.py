"""Checksum validation to distinguish real identifiers from numbers that only match their format."""

# The Verhoeff permutation, applied to a digit once per position from the right.
_VERHOEFF_PERMUTATION = (1, 5, 7, 6, 2, 8, 3, 0, 9, 4)


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number: with every second digit from the right doubled, the digit sum must end in 0."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN with the mod-97 checksum, which maps letters to 10-35 (ISO 13616)."""
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
        == 1
    )


def passes_verhoeff(digits: str) -> bool:
    """Validate an Aadhaar number: the permuted digits must multiply to the identity in the dihedral group D5."""
    product = 0
    for position, digit in enumerate(map(int, reversed(digits))):
        for _ in range(position % 8):
            digit = _VERHOEFF_PERMUTATION[digit]
        rotation = (product - digit if product >= 5 else product + digit) % 5
        product = rotation + 5 * ((product >= 5) != (digit >= 5))
    return product == 0
