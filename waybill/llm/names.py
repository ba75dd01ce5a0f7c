"""Reference data on personal names and alphabets for the surrogate operator."""

from __future__ import annotations

# Common given names, keyed by script and gender. Each name appears in only one list.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        Alice Amanda Anna Barbara Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah Helen
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy
        Olivia Patricia Priya Rachel Sandra Sarah Sophie Susan Ursula""".split(),
    (
        "LATIN",
        "male",
    ): """
        Ahmed Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward François George Hans
        Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed
        Paul Peter Pierre Richard Robert Stefan Steven Thomas William""".split(),
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("GREEK", "female"): "Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("GREEK", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics that indicate a name follows.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra Srta".split()

# Gendered surname suffixes. The suffix is preserved and only the stem is replaced.
GENDERED_ENDINGS = "ов ова ев ева ин ина ский ская ski ska ová ος ου ης η".split()

# Vowels and consonants for generating surrogate words, keyed by script (the first word of a letter's Unicode name).
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоу", "бвгджзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνξπρτφχ"),
}
