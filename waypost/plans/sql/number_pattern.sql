-- A decimal number with optional point and exponent, and spaces around it.
' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
