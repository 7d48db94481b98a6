"""Lowercase word lists for detecting and generating person names, by script and gender."""

FEMALE, MALE, EITHER = "female", "male", "either"

# Common given names that are not also everyday words.
GIVEN_NAMES = {
    ("LATIN", FEMALE): (
        "alice anna barbara camille carmen claire elena elizabeth emily emma hannah isabel jane jennifer jessica "
        "julia laura linda lucia maria marie mary monika olivia patricia petra sabine sarah sophie susan"
    ).split(),
    ("LATIN", MALE): (
        "andreas antonio carlos charles daniel david george hans jacques james javier john jose joseph juan klaus "
        "louis luis matthew michael miguel nicolas paul peter pierre richard robert stefan thomas william"
    ).split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    ("GREEK", FEMALE): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία".split(),
    ("GREEK", MALE): "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
}

# Stems of common family names, without the suffixes below.
FAMILY_STEMS = {
    "LATIN": (
        "becker bernard castro clark dubois evans fischer garcia harris jones keller laurent lewis lopez moreau "
        "morales ortega phillips schmidt taylor wagner wilson"
    ).split(),
    "CYRILLIC": "бел волк зайц козл кузнец мороз новик орл смирн сокол".split(),
    "GREEK": "βλάχ λάμπρ μακρ μαύρ παπαδόπουλ σταυρόπουλ".split(),
}

# Gendered family name suffixes, longest first. These are preserved when a name is replaced.
FAMILY_ENDINGS = tuple("ская ский ова ева ина ов ев ин ко ου ος ης ας".split())

# Given name suffixes, vowels and consonants used to generate synthetic names.
GIVEN_ENDINGS = {
    "LATIN": {
        FEMALE: ("a", "ine", "ette"),
        MALE: ("o", "us", "ert"),
        EITHER: ("ey", "en"),
    },
    "CYRILLIC": {
        FEMALE: ("а", "ия", "ина"),
        MALE: ("ий", "ан", "ор"),
        EITHER: ("и", "е"),
    },
    "GREEK": {FEMALE: ("ία", "ίνα", "ή"), MALE: ("ός", "ής", "άς"), EITHER: ("ί", "έ")},
}
VOWELS = {"LATIN": "aeiou", "CYRILLIC": "аеиоуя", "GREEK": "αεηιοω"}
CONSONANTS = {
    "LATIN": "bcdfghjklmnpqrstvwxyz",
    "CYRILLIC": "бвгдзклмнпрстфх",
    "GREEK": "βγδζθκλμνπρτφχ",
}

TITLES = {
    **dict.fromkeys(
        "mrs ms miss frau madame mme señora sra госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys("mr herr monsieur señor sr господин κύριος".split(), MALE),
    **dict.fromkeys("dr prof".split(), EITHER),
}

GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
