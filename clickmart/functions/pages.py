"""Extract embedded data and headings from product page HTML.

Pages are scanned left to right, consuming whole tags, comments and raw text elements, so text that
looks like markup inside them is skipped. Unclosed constructs extend to the end of the page, which
keeps the scan linear.
"""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the rest of a tag after its name. A quoted attribute value may contain ">".
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+(?:>|\z)"""
_TAG = f"</?[A-Za-z]{_TAG_REST}"

# Unicode's White_Space characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _tag_start_pattern(name: str) -> str:
    return rf"<{name}(?=[\s/>])"


def _text_element_pattern(name: str, content: str = ".*?") -> str:
    return rf"{_tag_start_pattern(name)}{_TAG_REST}{content}(?:{_tag_start_pattern('/' + name)}{_TAG_REST}|\z)"


# Matches comments and elements whose content is raw text, even if it looks like markup.
_COMMENT_OR_RAW_TEXT = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        *map(_text_element_pattern, ["script", "style", "textarea", "title"]),
    ]
)


def _before_tag_pattern(tag: str) -> str:
    """Build a regex matching everything before the next `tag` outside comments and raw text."""
    return rf"(?:[^<]++|(?!{_tag_start_pattern(tag)})(?>{_COMMENT_OR_RAW_TEXT}|{_TAG}|<))*+"


def extract_script_object(page: Column, variable: str) -> Column:
    """Extract the object literal from the first script containing `var <variable> = {...};`.

    The match ends at the first `};`, so it may be invalid JSON. Returns NULL if no script matches.
    """
    script_regex = rf"(?is)\G{_before_tag_pattern('script')}{_text_element_pattern('script', '(.*?)')}"
    assignment_regex = (
        rf"(?s)\A(?>.*?var {re.escape(variable)}\s*+=\s*+(?=\{{))(.*?\}});"
    )
    scripts = F.regexp_extract_all(page, F.lit(script_regex), 1)
    literals = F.transform(
        scripts, lambda script: F.regexp_extract(script, assignment_regex, 1)
    )
    return F.get(F.array_remove(literals, ""), 0)


def first_heading(page: Column) -> Column:
    """Return the trimmed text of the first h1 element, or '' if there is none.

    Spark has no HTML entity decoder, so headings are passed in batches to an Arrow UDF, which
    decodes those containing an ampersand.
    """

    @F.arrow_udf("string")
    def decode_entities(texts: pa.Array) -> pa.Array:
        has_entity = pc.match_substring(texts, "&")
        decoded = pa.array(
            map(html.unescape, texts.filter(has_entity).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, has_entity, decoded)

    h1_regex = (
        rf"(?is)\A{_before_tag_pattern('h1')}{_TAG}({_before_tag_pattern('/h1')})"
    )
    text = F.regexp_replace(
        F.regexp_extract(page, h1_regex, 1), f"(?is){_COMMENT_OR_RAW_TEXT}|{_TAG}", ""
    )
    # Python rejects integers with thousands of digits, so truncate numeric entities to eight
    # significant digits. A truncated value is still outside the Unicode range.
    text = F.regexp_replace(text, "&#0*([0-9]{1,8})[0-9]*+", "&#$1")
    return F.btrim(decode_entities(F.coalesce(text, F.lit(""))), F.lit(_WHITE_SPACE))
