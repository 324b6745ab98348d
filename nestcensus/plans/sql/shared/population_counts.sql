-- uses: breeding_pairs
SELECT * FROM breeding_pairs
WHERE popid IS NOT NULL AND breedingseason IS NOT NULL AND species IS NOT NULL
