-- uses: parsed_lines
SELECT * EXCLUDE (outcome) FROM parsed_lines WHERE outcome = 'accepted'
