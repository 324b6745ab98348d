-- uses: numbered_occurrences
SELECT occurrenceID, popid, breedingseason, species, usagekey FROM numbered_occurrences
