-- The labelled rows in the default windows.
SELECT *
FROM labelled_rows
WHERE cut = 'arrival' AND seconds = 10
