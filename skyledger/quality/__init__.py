"""Data quality: declarative checks, station coverage and screening for faulty readings."""
