-- uses: join_country_names, listed_countries
SELECT * FROM join_country_names SEMI JOIN listed_countries USING (country)
