"""Generic relational operators that stay parallel under data skew."""
