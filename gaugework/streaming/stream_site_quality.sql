-- needs: profile_observations
SELECT * FROM profile_observations
