"""Lowercase gazetteers and context keywords used by the PII labeling functions."""


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, German, French and Spanish.
GIVEN_NAMES = _words(
    """alice andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily
    emma francisco hans james jane jean jennifer john josé joseph juan julia karen klaus laura linda
    lucía manuel maria marie mary michael nicolas patricia paul peter pierre richard robert sarah
    sophie stefan susan thomas ursula william"""
)
SURNAMES = _words(
    """anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía
    gonzález johnson jones lópez martin martínez meyer miller moore moreau müller petit rodríguez
    sánchez schmidt schneider smith taylor wagner weber williams wilson"""
)
# Capitalised words that begin or end the names of places and organisations.
NON_PERSON_WORDS = _words(
    """agency association avenue bank city college commons company corporation foundation general
    group inc institute kingdom licence license ltd new north public republic river road saint san
    school software south states street the union united university version"""
)
STREET_TYPES = _words(
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
# The most common IBAN country codes.
IBAN_COUNTRIES = _words(
    "at be ch cz de dk es fi fr gb gr hu ie it lu nl no pl pt ro se"
)
# API key and token prefixes of widely used public services.
KEY_PREFIXES = (
    "aiza",
    "akia",
    "eyj",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# North American toll-free area codes, which indicate business numbers.
TOLL_FREE_CODES = _words("800 833 844 855 866 877 888")
# Sample SSNs that were printed in advertisements and are never issued.
SAMPLE_SSNS = _words("078-05-1120 219-09-9999")

# Context keywords that indicate each PII type.
POSITIVE_CUES = {
    "address": _words(
        "address adresse anschrift deliver dirección live lives resides ship"
    ),
    "birthdate": _words("birth birthday born dob geboren nacimiento naissance"),
    "iban": _words("account bank compte cuenta iban konto transfer"),
    "name": _words(
        "contact dear dr frau herr madame monsieur mr mrs ms name prof señor signed"
    ),
    "secret": _words("apikey authorization bearer key passwd password secret token"),
    "ssn": _words("security social ssn taxpayer"),
    "telephone": _words("call fax mobile phone tel telefon teléfono téléphone"),
}
# Context keywords that indicate a false positive.
NEGATIVE_CUES = _words(
    "checksum commit hash invoice isbn md5 order part published released serial sha256 sku version"
)
