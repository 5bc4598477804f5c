-- uses: sheet_emails, mapped_emails
SELECT email, full_name, alias, if(n_lines IS NULL, 'N/A', team) AS team, coalesce(n_lines, 0) AS mapping_lines
FROM sheet_emails FULL JOIN mapped_emails USING (email)
