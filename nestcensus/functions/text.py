"""SQL expressions for identifiers, names and other strings."""

from string import ascii_lowercase, ascii_uppercase

_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_SAFE_FOLDER_NAME_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,63}\z"


def event_id(
    site: str = "popid", season: str = "breedingseason", species: str = "species"
) -> str:
    """Build the id ``<site>-<season>-<species>``, using ``NA`` for null parts."""
    parts = ", ".join(
        f"coalesce(string({part}), 'NA')" for part in (site, season, species)
    )
    return f"concat_ws('-', {parts})"


def specific_epithet(name: str) -> str:
    """Extract the second word of a scientific name, splitting on non-alphanumeric characters."""
    return rf"get(split({name}, r'[^\p{{L}}\p{{N}}]+'), 1)"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike ``lower``, this does not load Unicode tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_taxonomic_status(status: str) -> str:
    """Convert a taxonomic status to the lowercase form used in the archive."""
    return ascii_lower(status)


def is_blank(text: str) -> str:
    """Return true if the text is null, empty or only spaces, tabs and line breaks."""
    return rf"({text} RLIKE r'[^ \t\r\n]') IS NOT TRUE"


def concat_matching_conditions(**conditions: str) -> str:
    """Join the names of the true conditions with commas, in order; empty if none is true."""
    names = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"concat_ws(',', {names})"


def xml_text(text: str) -> str:
    """Remove characters that are invalid in XML 1.0 even when escaped."""
    return f"regexp_replace({text}, r'{_INVALID_XML_CHARS_PATTERN}', '')"


def folder_name(identifier: str) -> str:
    """Return the identifier if it is a safe directory name, otherwise its SHA-256 digest.

    This guards against slashes, dot-only names, overlong names and case-insensitive file systems.
    """
    return (
        f"IF({identifier} RLIKE r'{_SAFE_FOLDER_NAME_PATTERN}', {identifier},"
        f" concat('sha256-', sha2({identifier}, 256)))"
    )
