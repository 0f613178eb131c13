-- uses: counted_touches
SELECT * EXCLUDE (copies) FROM counted_touches
