-- uses: labelled_rows, spot_countries
SELECT * FROM labelled_rows LEFT JOIN spot_countries USING (latitude, longitude)
