"""Plain Python reference implementations that compute expected results without the library."""
