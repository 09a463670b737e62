"""Normalize XML documents so that ``from_xml`` parses them correctly.

``from_xml`` does not support namespaces or DOCTYPE entities, and matches names case-insensitively.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from blogsieve.functions.columns import bind

# Whitespace, comments and processing instructions, which may surround the root element.
XML_MISC_PATTERN = r"(?:[ \t\r\n]++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"

_DECLARATION = r"\A\uFEFF?(?:<\?xml\s+version\s*=[^<>]*\?>)?"
_PROLOG = (
    rf"(?s){_DECLARATION}({XML_MISC_PATTERN})(?:<!DOCTYPE\s[^<>\[]*+(\[.*?\]\s*)?>)?"
)
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_VALUE = rf"\s*+=\s*+{_QUOTED}"
_CDATA_OR_COMMENT = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)"
_PREDEFINED_ENTITY = "#|(?:amp|lt|gt|quot|apos);"
_FIRST_ENTITY = (
    rf"(?s)\A(?:[^<&]++|{_CDATA_OR_COMMENT}|<|&(?={_PREDEFINED_ENTITY}))*+&([\w.:-]++);"
)

# Limits on entities expanded and characters added, to guard against entity expansion attacks.
MAX_EXPANSIONS, MAX_GROWTH = 100, 8 << 20


def _expand_entity(
    document: Column, name: Column, declarations: Column, max_length: Column
) -> Column:
    """Replace all references to an entity with its value.

    Return null if the entity has no declared value or the result would exceed ``max_length``.
    """
    declaration_pattern = F.format_string(rf"<!ENTITY\s++\Q%s\E\s++({_QUOTED})", name)
    quoted_value = F.get(F.regexp_extract_all(declarations, declaration_pattern), 0)
    value = F.regexp_replace(quoted_value, r"\A.|.\z", "")
    attribute_safe_value = F.regexp_replace(
        F.regexp_replace(value, '"', "&quot;"), "'", "&apos;"
    )
    value = F.when(value.contains("<"), value).otherwise(attribute_safe_value)

    pattern = F.format_string(
        rf"(?s)\G((?:[^<&]++|{_CDATA_OR_COMMENT}|(?!&\Q%1$s\E;).)*+)&\Q%1$s\E;", name
    )
    replacement = F.concat(F.lit("$1"), F.regexp_replace(value, r"[\\$0-9]", r"\\$0"))
    estimated_length = F.length(document) + F.regexp_count(document, pattern).cast(
        "long"
    ) * F.length(value)
    return F.when(
        estimated_length <= max_length, F.regexp_replace(document, pattern, replacement)
    )


def strip_prolog(body: Column) -> Column:
    """Remove the XML declaration and DOCTYPE, and expand the entities that the DOCTYPE declares.

    External entities are never fetched. A document that references one yields null.
    """
    max_length = F.length(body) + MAX_GROWTH

    def expand_entities(declarations: Column) -> Column:
        def expand_first_entity(document: Column, _: Column) -> Column:
            name = F.regexp_extract(document, _FIRST_ENTITY, 1)
            expanded = bind(
                name,
                lambda entity: _expand_entity(
                    document, entity, declarations, max_length
                ),
            )
            return F.when(name == "", document).otherwise(expanded)

        n_steps = F.when(declarations.contains("<!ENTITY"), MAX_EXPANSIONS).otherwise(0)
        steps = F.array_repeat(F.lit(0), n_steps)
        return F.aggregate(
            steps, F.regexp_replace(body, _PROLOG, "$1"), expand_first_entity
        )

    internal_subset = F.regexp_extract(body, _PROLOG, 2)
    return bind(
        F.regexp_replace(internal_subset, r"(?s)<!--.*?(?:-->|\z)", ""), expand_entities
    )


def strip_root_namespace_prefixes(document: Column, root: str) -> Column:
    """Strip all tag prefixes bound to the root's namespace. Return null if the root is not ``root``."""
    root_pattern = rf"(?s)\A{XML_MISC_PATTERN}<(?:([\w.-]+):)?{root}((?:\s++[^\s=<>]++{_VALUE})*+)[\s/>]"
    prefix, attributes = (
        F.regexp_extract(document, root_pattern, group) for group in (1, 2)
    )
    root_xmlns_pattern = F.format_string(
        r"""\sxmlns:?\Q%s\E\s*=\s*["']([^"']*)""", prefix
    )
    namespace = F.get(F.regexp_extract_all(attributes, root_xmlns_pattern), 0)
    escaped_namespace = F.regexp_replace(namespace, r"[^A-Za-z0-9]", r"\\$0")
    alias_pattern = F.concat(
        F.lit(r"""xmlns:([\w.-]+)\s*=\s*["']"""), escaped_namespace, F.lit("""["']""")
    )
    aliases = F.coalesce(F.regexp_extract_all(document, alias_pattern), F.array())

    def strip_prefixes(prefixes: Column) -> Column:
        alternation = F.array_join(prefixes, r"\E|\Q")
        tag_pattern = F.format_string(
            rf"(?s)({_CDATA_OR_COMMENT})|(</?)(?:\Q%s\E):", alternation
        )
        return F.when(alternation == "", document).otherwise(
            F.regexp_replace(document, tag_pattern, "$1$2")
        )

    prefixes = F.array_except(F.array_append(aliases, prefix), F.lit([""]))
    return F.when(document.rlike(root_pattern), bind(prefixes, strip_prefixes))


def rename_case_variants(
    document: Column, names: Sequence[str], tag_with_attributes: str
) -> Column:
    """Rename tags, and attributes of ``tag_with_attributes``, that differ from ``names`` only in case."""
    alternation = "|".join(names)
    case_variant = rf"(?!(?:{alternation})[\s/>=])(?i:{alternation})(?=[\s/>=])"
    other_attribute = rf"\s++(?!{case_variant})[^\s=<>]++{_VALUE}"
    attribute_context = rf"(?:<{tag_with_attributes}|\G(?<=[A-Za-z]){_VALUE})(?:{other_attribute})*+\s++"
    pattern = rf"(?s)({_CDATA_OR_COMMENT})|(</?|{attribute_context})({case_variant})"
    renamed = F.regexp_replace(document, pattern, "$1$2$3$3")
    variant_attribute = rf"{tag_with_attributes}(?:{other_attribute})*+\s++\w"
    may_have_variants = document.rlike(rf"<(?:[a-z]*+[A-Z]|{variant_attribute})")
    return F.when(may_have_variants, renamed).otherwise(document)
