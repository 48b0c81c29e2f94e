"""Named display formats, defined as patterns for Spark's ``format_number``."""

# "money" puts a minus sign after the currency symbol, "signed_money" before it.
DISPLAY_PATTERNS = {
    "count": "#,##0",
    "percent": "0.00%",
    "minutes": "0.00' minutes'",
    "days": "0.00' days'",
    "money": "'{symbol}'#,##0.00;'{symbol}'-#,##0.00",
    "signed_money": "'{symbol}'#,##0.00",
    "plain": "0.0###################",
}

CURRENCY_SYMBOLS = {"INR": "₹", "USD": "$", "EUR": "€", "GBP": "£"}
DEFAULT_CURRENCY = "INR"


def get_display_pattern(format_name: str, currency: str = DEFAULT_CURRENCY) -> str:
    """Return the pattern for a named format, using the currency code if it has no known symbol."""
    symbol = CURRENCY_SYMBOLS.get(currency, f"{currency} ")
    return DISPLAY_PATTERNS[format_name].format(symbol=symbol)
