from samplewatch.cli import main

main()
